"""Signatures of licenses, written for texts that are lower-cased words with one space between them.

Each line has a keyword, a label and a regular expression over words. A
document is searched for a signature only if it has the keyword. Signatures
stand in order of priority: whole license texts, then names, then hints.
``~`` stands for an optional ``version`` or ``v`` before a number.
"""

#: Sentences that only the text or the notice of one license has.
TEXTS = """
apache apache-2.0 licensed under the apache license ~2 0
apache apache-2.0 you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
apache apache-1.1 this product includes software developed by the apache software foundation
deal mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
advertising mit-advertising the name of [a-z0-9 ]{1,80} shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
fee isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
fee 0bsd permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
fee hpnd permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
endorse bsd-3-clause neither the name of [a-z0-9 ]{1,80} nor the names of its contributors may be used to endorse or promote products
advertising bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledge?ment
redistribute gpl-2.0-or-later you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
redistribute gpl-3.0-or-later you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
redistribute lgpl-2.1-or-later you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
redistribute lgpl-3.0-or-later you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
affero agpl-3.0-or-later under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
verbatim gpl everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
documentation gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mozilla mpl-2.0 this source code form is subject to the terms of the mozilla public license ~2 0
contents mpl-1.1 the contents of this file are subject to the (?:netscape|mozilla) public license ~1 1
eclipse epl-1.0 this program and the accompanying materials are made available under the terms of the eclipse public license ~1 0
eclipse epl-2.0 this program and the accompanying materials are made available under the terms of the eclipse public license ~2 0
unencumbered unlicense this is free and unencumbered software released into the public domain
fuck wtfpl do what the fuck you want to public license
misrepresented zlib the origin of this software must not be misrepresented you must not claim that you wrote the original software
boost bsl-1.0 boost software license version 1 0
organization bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
waived cc0-1.0 has waived all copyright and related or neighbou?ring rights
dedicated cc0-1.0 dedicated (?:the|this) work to the public domain by waiving all of (?:his|her|their|his or her) rights
artistic artistic-2.0 the artistic license 2 0
agreement postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
python psf-2.0 python software foundation license ~2
sil ofl-1.1 this font software is licensed under the sil open font license ~1 1
reserved ofl-1.1 with reserved font name
llama llama-community llama [0-9 ]{1,4}is licensed under the llama [0-9 ]{1,4}community license
retain beerware as long as you retain this notice you can do whatever you want with this stuff
charityware vim vim is charityware
openssl openssl this product includes software developed by the openssl project
evil json the software shall be used for good not evil
managed elastic-2.0 you may not provide the software to third parties as a hosted or managed service
production busl-1.1 you may make production use of the licensed work
"""

#: Names of licenses, the more exact before the more general.
NAMES = """
apache apache-2.0 apache (?:software )?(?:public )?licen[cs]e ~2(?: 0)?
apache apache-2.0 apache 2 0(?: licen[cs]e| licensed)?
apache apache-1.1 apache (?:software )?licen[cs]e ~1 1
apache apache-1.0 apache (?:software )?licen[cs]e ~1 0
apache apache apache (?:software )?(?:public )?licen[cs]e
mit mit (?:the )?mit licen[cs]e
expat mit (?:the )?expat licen[cs]e
mit mit (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit
x11 x11 (?:mit )?x11 licen[cs]e
isc isc (?:the )?isc licen[cs]e
bsd 0bsd (?:zero|0) clause bsd(?: licen[cs]e)?
bsd bsd-2-clause (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?
freebsd bsd-2-clause freebsd licen[cs]e
bsd bsd-3-clause (?:modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?
bsd bsd-4-clause (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[cs]e)?
bsd bsd bsd(?: style)? licen[cs]e
affero agpl-3.0 (?:gnu )?affero (?:general public|gpl) licen[cs]e(?: ~3(?: 0)?)?
agpl agpl-3.0 (?:gnu )?agpl(?: ~3(?: 0)?)?
agplv3 agpl-3.0 (?:gnu )?agplv3
lesser lgpl-2.1 (?:gnu )?lesser general public licen[cs]e ~2 1
lesser lgpl-3.0 (?:gnu )?lesser general public licen[cs]e ~3(?: 0)?
lesser lgpl (?:gnu )?lesser general public licen[cs]e
library lgpl-2.0 (?:gnu )?library general public licen[cs]e(?: ~2(?: 0)?)?
lgpl lgpl-2.1 (?:gnu )?lgpl ~2 1
lgpl lgpl-3.0 (?:gnu )?lgpl ~3(?: 0)?
lgpl lgpl (?:gnu )?lgpl
lgplv3 lgpl-3.0 (?:gnu )?lgplv3
general gpl-2.0-or-later (?:gnu )?general public licen[cs]e ~2(?: 0)? or (?:any )?later
general gpl-3.0-or-later (?:gnu )?general public licen[cs]e ~3(?: 0)? or (?:any )?later
general gpl-1.0 (?:gnu )?general public licen[cs]e ~1(?: 0)?
general gpl-2.0 (?:gnu )?general public licen[cs]e ~2(?: 0)?
general gpl-3.0 (?:gnu )?general public licen[cs]e ~3(?: 0)?
general gpl gnu general public licen[cs]e
gpl gpl-2.0 (?:gnu )?gpl ~2(?: 0)?
gpl gpl-3.0 (?:gnu )?gpl ~3(?: 0)?
gplv2 gpl-2.0 (?:gnu )?gplv2
gplv3 gpl-3.0 (?:gnu )?gplv3
gpl gpl gnu gpl
documentation gfdl-1.2 (?:gnu )?free documentation licen[cs]e ~1 2
documentation gfdl-1.3 (?:gnu )?free documentation licen[cs]e ~1 3
documentation gfdl (?:gnu )?free documentation licen[cs]e
gfdl gfdl (?:gnu )?gfdl
mozilla mpl-1.1 mozilla public licen[cs]e ~1 1
mozilla mpl-2.0 mozilla public licen[cs]e ~2(?: 0)?
mozilla mpl mozilla public licen[cs]e
eclipse epl-1.0 eclipse public licen[cs]e ~1(?: 0)?
eclipse epl-2.0 eclipse public licen[cs]e ~2(?: 0)?
eclipse epl eclipse public licen[cs]e
eclipse edl-1.0 eclipse distribution licen[cs]e
european eupl-1.1 european union public licen[cs]e ~1 1
european eupl-1.2 european union public licen[cs]e ~1 2
european eupl european union public licen[cs]e
cddl cddl-1.0 cddl(?: ~1 0)?
development cddl common development and distribution licen[cs]e
common cpl-1.0 common public licen[cs]e(?: ~1 0)?
ibm ipl-1.0 ibm public licen[cs]e
microsoft ms-pl microsoft public licen[cs]e
microsoft ms-rl microsoft reciprocal licen[cs]e
artistic artistic-1.0 artistic licen[cs]e ~1(?: 0)?
artistic artistic-2.0 artistic licen[cs]e ~2(?: 0)?
artistic artistic artistic licen[cs]e
perl artistic-gpl under the same terms as perl itself
boost bsl-1.0 boost software licen[cs]e
business busl-1.1 business source licen[cs]e(?: ~1 1)?
side sspl-1.0 server side public licen[cs]e
elastic elastic-2.0 elastic licen[cs]e(?: ~2(?: 0)?)?
commons commons-clause commons clause licen[cs]e condition
zlib zlib zlib(?: libpng)? licen[cs]e
python psf-2.0 python software foundation licen[cs]e
psf psf-2.0 psf licen[cs]e
php php-3.01 php licen[cs]e(?: ~3 01)?
ruby ruby ruby licen[cs]e
postgresql postgresql postgresql licen[cs]e
openssl openssl openssl licen[cs]e
unlicense unlicense (?:the )?unlicense
wtfpl wtfpl wtfpl
font ofl-1.1 (?:sil )?open font licen[cs]e(?: ~1 1)?
latex lppl latex project public licen[cs]e
academic afl-3.0 academic free licen[cs]e
software osl-3.0 open software licen[cs]e ~3(?: 0)?
ncsa ncsa (?:university of illinois )?ncsa open source licen[cs]e
illinois ncsa university of illinois open source licen[cs]e
permissive upl-1.0 universal permissive licen[cs]e
cecill cecill cecill(?: [abc])?(?: licen[cs]e)?
mulan mulanpsl-2.0 mulan (?:permissive software licen[cs]e|psl)(?: ~2)?
openrail openrail (?:bigscience |creativeml )?(?:bigcode )?openrail(?: m)?(?: licen[cs]e)?
llama llama-community llama [0-9 ]{0,4}community licen[cs]e
gemma gemma gemma terms of use
database odbl-1.0 open database licen[cs]e
odbl odbl-1.0 odbl(?: ~1 0)?
commons odc-by open data commons attribution licen[cs]e
commons pddl open data commons public domain dedication and licen[cs]e
government ogl-3.0 open government licen[cs]e(?: ~3 0)?
ouverte etalab-2.0 (?:etalab )?licence ouverte(?: ~2 0)?
deutschland dl-de-by-2.0 datenlizenz deutschland
cc0 cc0-1.0 (?:creative commons )?cc0(?: 1 0)?(?: universal)?
zero cc0-1.0 creative commons zero
cc cc-by-nc-nd cc by nc nd(?: [1-4] [05])?
cc cc-by-nc-sa cc by nc sa(?: [1-4] [05])?
cc cc-by-nc cc by nc(?: [1-4] [05])?
cc cc-by-nd cc by nd(?: [1-4] [05])?
cc cc-by-sa cc by sa(?: [1-4] [05])?
cc cc-by-1.0 cc by 1 0
cc cc-by-2.0 cc by 2 0
cc cc-by-2.5 cc by 2 5
cc cc-by-3.0 cc by 3 0
cc cc-by-4.0 cc by 4 0
creative cc-by-nc-nd creative commons attribution non ?commercial no deriv(?:ative|ative work)?s
creative cc-by-nc-sa creative commons attribution non ?commercial share ?alike
creative cc-by-nc creative commons attribution non ?commercial
creative cc-by-nd creative commons attribution no deriv(?:ative|ative work)?s
creative cc-by-sa creative commons attribution share ?alike
creative cc-by creative commons attribution
creative cc creative commons(?: public)? licen[cs]e
creativecommons cc creativecommons org licenses (?:by|nc|nd|sa)(?: (?:nc|nd|sa)){0,2}
creativecommons cc0-1.0 creativecommons org publicdomain zero
lizenz cc creative commons lizenz
"""

#: Phrases that speak of rights without naming a license.
HINTS = """
domain public-domain (?:released|dedicated|placed|is|are) (?:in|into|to) the public domain
domaine public-domain (?:dans le|appartient au) domaine public
gemeinfrei public-domain (?:ist|sind|gilt als) gemeinfrei
dominio public-domain (?:en el|de) dominio público
proprietary proprietary proprietary and confidential
unauthorized proprietary unauthorized copying of this file (?:via any medium )?is strictly prohibited
prohibited proprietary (?:reproduction|redistribution|copying) (?:is |in any form is )?(?:strictly )?prohibited
reproduced proprietary no part of this (?:publication|book|work) may be reproduced
noncommercial non-commercial for (?:personal )?(?:and )?noncommercial use only
commercial non-commercial for (?:personal and )?non commercial (?:use|purposes) only
réservés reserved tous droits réservés
vorbehalten reserved alle rechte vorbehalten
reservados reserved todos los derechos reservados
copyright copyright copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?
copyright copyright copyright © ?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?
licensed licensed licensed under the terms of
"""

#: Identifiers with which source files name their license in a tag of their own.
TAGS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 ECL-2.0 EPL-1.0
EPL-2.0 EUPL-1.2 GFDL-1.3-only GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later
LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA ODbL-1.0 OFL-1.1 OSL-3.0 PostgreSQL PSF-2.0 Unlicense
UPL-1.0 WTFPL X11 Zlib
"""
