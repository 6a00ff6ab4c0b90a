"""Jobs: read the shop tables under a folder and run an operator."""
