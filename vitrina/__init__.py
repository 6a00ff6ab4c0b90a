"""vitrina: whole-table Spark jobs for an online jewellery shop.

``vitrina.sources`` reads the shop tables with their declared schemas,
``vitrina.functions`` holds shared column functions, ``vitrina.operators``
the DataFrame operators by domain, ``vitrina.plans`` the jobs that run them
over a table folder, and ``vitrina.streaming`` the Structured Streaming jobs.
"""
