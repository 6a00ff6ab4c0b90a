"""Wordings of license bodies, headings, links and short names, written as words joined by blanks."""

from __future__ import annotations

#: One signature a line: label, certainty, words.  A longer wording wins over a shorter one within it.
TEXTS = """
mit 0.7 permission is hereby granted free of charge
mit 0.95 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit 0.9 to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit 0.9 the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit 0.8 in no event shall the authors or copyright holders be liable for any claim damages or other liability
mit 0.9 opensource org licenses mit
mit-0 0.9 mit no attribution
x11 0.9 except as contained in this notice the name of the x consortium shall not be used in advertising
json 0.95 the software shall be used for good not evil
bsd 0.8 redistribution and use in source and binary forms
bsd 0.9 redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd 0.8 redistributions of source code must retain the above copyright notice
bsd 0.8 redistributions in binary form must reproduce the above copyright notice
bsd 0.7 this software is provided by the copyright holders and contributors
bsd 0.8 this software is provided by the regents and contributors
bsd 0.9 berkeley software distribution license
bsd-3-clause 0.9 neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
bsd-3-clause 0.9 neither the name of the university nor the names of its contributors may be used to endorse or promote products
bsd-3-clause 0.8 may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause 0.9 all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-2-clause 0.8 bsd 2 clause
bsd-3-clause 0.8 bsd 3 clause
bsd-4-clause 0.8 bsd 4 clause
bsd-2-clause 0.9 bsd 2 clause license
bsd-3-clause 0.9 bsd 3 clause license
bsd-4-clause 0.9 bsd 4 clause license
bsd-2-clause 0.8 2 clause bsd
bsd-3-clause 0.8 3 clause bsd
bsd-4-clause 0.8 4 clause bsd
bsd-2-clause 0.9 simplified bsd license
bsd-2-clause 0.8 freebsd license
bsd-3-clause 0.9 new bsd license
bsd-3-clause 0.9 modified bsd license
bsd-3-clause 0.9 revised bsd license
bsd-4-clause 0.9 original bsd license
bsd-3-clause-clear 0.9 bsd 3 clause clear license
bsd-2-clause-patent 0.9 bsd 2 clause plus patent license
0bsd 0.9 bsd zero clause license
0bsd 0.9 zero clause bsd
0bsd 0.8 0bsd
isc 0.8 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc 0.95 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
isc 0.9 permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
0bsd 0.95 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd 0.9 permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd 0.9 permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
postgresql 0.95 permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
ncsa 0.9 to deal with the software without restriction including without limitation the rights
ncsa 0.95 university of illinois ncsa open source license
zlib 0.9 in no event will the authors be held liable for any damages arising from the use of this software
zlib 0.95 the origin of this software must not be misrepresented
zlib 0.95 altered source versions must be plainly marked as such
libpng 0.9 permission is hereby granted to use copy modify and distribute this source code or portions hereof for any purpose without fee
bsl-1.0 0.95 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsl-1.0 0.9 the copyright notices in the software and this entire statement including the above license grant
bsl-1.0 0.9 boost org license 1 0
unicode 0.95 permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
unlicense 0.95 this is free and unencumbered software released into the public domain
unlicense 0.9 anyone is free to copy modify publish use compile sell or distribute this software
unlicense 0.9 dedicate any and all copyright interest in the software to the public domain
unlicense 0.8 unlicense org
wtfpl 0.95 do what the fuck you want to public license
wtfpl 0.8 wtfpl
beerware 0.9 beer ware license
beerware 0.9 as long as you retain this notice you can do whatever you want with this stuff
gpl 0.5 gpl
gpl 0.6 gnu gpl
gpl-1.0 0.8 gplv1
gpl-2.0 0.8 gplv2
gpl-3.0 0.8 gplv3
gpl-2.0 0.8 gpl v2
gpl-3.0 0.8 gpl v3
gpl-2.0 0.8 gpl version 2
gpl-3.0 0.8 gpl version 3
gpl-1.0 0.8 gpl 1 0
gpl-2.0 0.8 gpl 2 0
gpl-3.0 0.8 gpl 3 0
gpl-2.0 0.7 gpl 2
gpl-3.0 0.7 gpl 3
gpl-2.0 0.9 gnu org licenses gpl 2 0
gpl-3.0 0.9 gnu org licenses gpl 3 0
gpl 0.8 gnu org licenses gpl
gpl-1.0 0.95 the license agreements of most software companies try to keep users at the mercy of those companies
gpl-2.0 0.95 by contrast the gnu general public license is intended to guarantee your freedom to share and change free software
gpl-3.0 0.95 by contrast the gnu general public license is intended to guarantee your freedom to share and change all versions of a program
gpl-3.0 0.95 the gnu general public license is a free copyleft license for software and other kinds of works
gpl 0.9 you should have received a copy of the gnu general public license
gpl 0.9 under the terms of the gnu general public license as published by the free software foundation
gpl-1.0 0.95 under the terms of the gnu general public license as published by the free software foundation either version 1
gpl-2.0 0.95 under the terms of the gnu general public license as published by the free software foundation either version 2 of the license
gpl-3.0 0.95 under the terms of the gnu general public license as published by the free software foundation either version 3 of the license
gpl-2.0 0.95 under the terms of the gnu general public license version 2 as published by the free software foundation
gpl-3.0 0.95 under the terms of the gnu general public license version 3 as published by the free software foundation
gpl-2.0 0.95 under the terms of the gnu general public license as published by the free software foundation version 2 of the license
gpl-3.0 0.95 under the terms of the gnu general public license as published by the free software foundation version 3 of the license
lgpl 0.5 lgpl
lgpl-2.0 0.8 lgplv2
lgpl-2.1 0.8 lgplv2 1
lgpl-3.0 0.8 lgplv3
lgpl-2.1 0.8 lgpl v2 1
lgpl-3.0 0.8 lgpl v3
lgpl-2.0 0.8 lgpl 2 0
lgpl-2.1 0.8 lgpl 2 1
lgpl-3.0 0.8 lgpl 3 0
lgpl-2.1 0.9 gnu org licenses lgpl 2 1
lgpl-3.0 0.9 gnu org licenses lgpl 3 0
lgpl-2.1 0.9 by contrast the gnu general public licenses are intended to guarantee your freedom to share and change free software
lgpl-3.0 0.95 this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
lgpl 0.9 you should have received a copy of the gnu lesser general public license
lgpl-2.0 0.9 you should have received a copy of the gnu library general public license
lgpl-2.0 0.95 under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license
lgpl-2.1 0.95 under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0 0.95 under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license
agpl 0.5 agpl
agpl-3.0 0.8 agplv3
agpl-3.0 0.8 agpl v3
agpl-3.0 0.8 agpl 3 0
agpl-3.0 0.9 gnu org licenses agpl 3 0
agpl-3.0 0.95 by contrast our general public licenses are intended to guarantee your freedom to share and change all versions of a program
agpl-3.0 0.95 remote network interaction use with the gnu general public license
agpl 0.9 you should have received a copy of the gnu affero general public license
agpl-3.0 0.95 under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license
gfdl 0.8 gfdl
gfdl-1.2 0.8 gfdl 1 2
gfdl-1.3 0.8 gfdl 1 3
gfdl 0.9 with no invariant sections no front cover texts and no back cover texts
gfdl 0.9 functional and useful document free in the sense of freedom
apache-2.0 0.7 apache 2 0
apache-2.0 0.9 apache org licenses license 2 0
apache-1.1 0.9 apache org licenses license 1 1
apache-2.0 0.9 unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind
apache-2.0 0.9 perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache 0.7 this product includes software developed by the apache software foundation
apache 0.8 products derived from this software may not be called apache
mpl-1.1 0.8 mpl 1 1
mpl-2.0 0.8 mpl 2 0
mpl-2.0 0.8 mplv2
mpl-2.0 0.9 mozilla org mpl 2 0
mpl-2.0 0.95 this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 0.95 if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1 0.95 the contents of this file are subject to the mozilla public license version 1 1
npl 0.9 netscape public license
epl-1.0 0.8 epl 1 0
epl-2.0 0.8 epl 2 0
epl-1.0 0.9 eclipse org legal epl v10
epl-2.0 0.9 eclipse org legal epl 2 0
epl 0.95 the accompanying program is provided under the terms of this eclipse public license
cpl-1.0 0.95 the accompanying program is provided under the terms of this common public license
ipl-1.0 0.9 ibm public license
eupl 0.6 eupl
eupl-1.1 0.8 eupl 1 1
eupl-1.2 0.8 eupl 1 2
eupl 0.95 this european union public licence the eupl applies to the work
cddl 0.6 cddl
cddl-1.0 0.8 cddl 1 0
cddl-1.1 0.8 cddl 1 1
cddl 0.9 subject to the terms of the common development and distribution license
osl-3.0 0.8 osl 3 0
osl 0.95 this open software license the license applies to any original work of authorship
afl-3.0 0.8 afl 3 0
afl 0.95 this academic free license the license applies to any original work of authorship
artistic-2.0 0.8 artistic 2 0
artistic-1.0 0.95 the intent of this document is to state the conditions under which a package may be copied
artistic-1.0 0.9 you may make and give away verbatim copies of the source form of the standard version of this package without restriction
artistic-2.0 0.95 this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
perl 0.9 under the same terms as perl itself
perl 0.9 under the same terms as the perl 5 programming language system itself
ruby 0.8 you may make and give away verbatim copies of the source form of the software without restriction
cc-by 0.8 creativecommons org licenses by
cc-by-3.0 0.95 creativecommons org licenses by 3 0
cc-by-4.0 0.95 creativecommons org licenses by 4 0
cc-by-sa 0.8 creativecommons org licenses by sa
cc-by-sa-3.0 0.95 creativecommons org licenses by sa 3 0
cc-by-sa-4.0 0.95 creativecommons org licenses by sa 4 0
cc-by-nc 0.8 creativecommons org licenses by nc
cc-by-nc-3.0 0.95 creativecommons org licenses by nc 3 0
cc-by-nc-4.0 0.95 creativecommons org licenses by nc 4 0
cc-by-nd 0.8 creativecommons org licenses by nd
cc-by-nd-3.0 0.95 creativecommons org licenses by nd 3 0
cc-by-nd-4.0 0.95 creativecommons org licenses by nd 4 0
cc-by-nc-sa 0.8 creativecommons org licenses by nc sa
cc-by-nc-sa-3.0 0.95 creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0 0.95 creativecommons org licenses by nc sa 4 0
cc-by-nc-nd 0.8 creativecommons org licenses by nc nd
cc-by-nc-nd-3.0 0.95 creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0 0.95 creativecommons org licenses by nc nd 4 0
cc-by-3.0 0.8 cc by 3 0
cc-by-4.0 0.8 cc by 4 0
cc-by-sa 0.7 cc by sa
cc-by-sa-3.0 0.8 cc by sa 3 0
cc-by-sa-4.0 0.8 cc by sa 4 0
cc-by-nc 0.7 cc by nc
cc-by-nc-4.0 0.8 cc by nc 4 0
cc-by-nd 0.7 cc by nd
cc-by-nd-4.0 0.8 cc by nd 4 0
cc-by-nc-sa 0.7 cc by nc sa
cc-by-nc-sa-4.0 0.8 cc by nc sa 4 0
cc-by-nc-nd 0.7 cc by nc nd
cc-by-nc-nd-4.0 0.8 cc by nc nd 4 0
cc0 0.7 cc0
cc0-1.0 0.9 cc0 1 0
cc0-1.0 0.95 creativecommons org publicdomain zero 1 0
cc0-1.0 0.9 has waived all copyright and related or neighboring rights
cc0-1.0 0.9 the person who associated a work with this deed has dedicated the work to the public domain
ofl-1.1 0.8 ofl 1 1
ofl 0.8 scripts sil org ofl
ofl 0.8 with reserved font name
ofl-1.1 0.95 the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
odbl 0.7 odbl
odbl-1.0 0.8 odbl 1 0
odbl 0.9 any rights in individual contents of the database are licensed under the database contents license
pddl-1.0 0.9 public domain dedication and license
busl-1.1 0.8 busl 1 1
busl-1.1 0.9 the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1.0 0.8 sspl 1 0
sspl-1.0 0.9 if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0 0.9 elastic license 2 0
elastic-2.0 0.9 you may not provide the software to third parties as a hosted or managed service
commons-clause 0.9 commons clause license condition
psf-2.0 0.9 this license agreement is between the python software foundation psf and the individual or organization
php-3.01 0.95 this source file is subject to version 3 01 of the php license
php-3.0 0.95 this source file is subject to version 3 0 of the php license
ms-pl 0.8 this license governs use of the accompanying software if you use the software you accept this license
ecl-2.0 0.8 ecl 2 0
upl-1.0 0.8 upl 1 0
upl-1.0 0.95 subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software
cecill 0.9 this software is governed by the cecill license under french law
cecill-b 0.9 this software is governed by the cecill b license under french law
cecill-c 0.9 this software is governed by the cecill c license under french law
openssl 0.9 this product includes software developed by the openssl project
ssleay 0.9 this product includes cryptographic software written by eric young
sleepycat 0.9 redistributions in any form must be accompanied by information on how to obtain complete source code for the db software
ijg 0.9 this software is based in part on the work of the independent jpeg group
ftl 0.9 freetype project license
lppl 0.9 latex project public license
w3c 0.9 w3c software notice and license
mulanpsl-2.0 0.9 mulan psl v2
blueoak-1.0.0 0.9 blue oak model license
all-rights-reserved 0.8 no part of this publication may be reproduced
all-rights-reserved 0.8 no part of this book may be reproduced
proprietary 0.9 unauthorized copying of this file via any medium is strictly prohibited
proprietary 0.8 proprietary and confidential
"""
