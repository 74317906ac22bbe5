"""Signatures of licences and of rights statements.

One rule a line: priority, keyword, label, pattern.  Patterns are regular expressions over a
text's words in lower case with single spaces between them, so "Version 2.0" is
``version 2 0``, and match whole words.  A rule is only tried on texts that hold its
keyword.  Priority 1 are machine-readable tags, 2 titles with a version, 3 sentences of
licence texts, 4 mere names and general statements.  Of rules with the same priority that
find the same words, the first one counts.
"""

RULES = r"""
1 spdx apache-2.0 spdx license identifier apache 2 0
1 spdx apache-1.1 spdx license identifier apache 1 1
1 spdx mit spdx license identifier mit
1 spdx mit-0 spdx license identifier mit 0
1 spdx gpl-3.0-or-later spdx license identifier gpl 3 0 or later
1 spdx gpl-3.0 spdx license identifier gpl 3 0( only)?
1 spdx gpl-2.0-or-later spdx license identifier gpl 2 0 or later
1 spdx gpl-2.0 spdx license identifier gpl 2 0( only)?
1 spdx lgpl-3.0-or-later spdx license identifier lgpl 3 0 or later
1 spdx lgpl-3.0 spdx license identifier lgpl 3 0( only)?
1 spdx lgpl-2.1-or-later spdx license identifier lgpl 2 1 or later
1 spdx lgpl-2.1 spdx license identifier lgpl 2 1( only)?
1 spdx lgpl-2.0 spdx license identifier lgpl 2 0( only| or later)?
1 spdx agpl-3.0-or-later spdx license identifier agpl 3 0 or later
1 spdx agpl-3.0 spdx license identifier agpl 3 0( only)?
1 spdx bsd-2-clause spdx license identifier bsd 2 clause
1 spdx bsd-3-clause spdx license identifier bsd 3 clause
1 spdx bsd-4-clause spdx license identifier bsd 4 clause
1 spdx 0bsd spdx license identifier 0bsd
1 spdx isc spdx license identifier isc
1 spdx zlib spdx license identifier zlib
1 spdx mpl-2.0 spdx license identifier mpl 2 0
1 spdx mpl-1.1 spdx license identifier mpl 1 1
1 spdx epl-2.0 spdx license identifier epl 2 0
1 spdx epl-1.0 spdx license identifier epl 1 0
1 spdx cddl-1.0 spdx license identifier cddl 1 0
1 spdx eupl-1.2 spdx license identifier eupl 1 2
1 spdx bsl-1.0 spdx license identifier bsl 1 0
1 spdx artistic-2.0 spdx license identifier artistic 2 0
1 spdx unlicense spdx license identifier unlicense
1 spdx wtfpl spdx license identifier wtfpl
1 spdx cc0-1.0 spdx license identifier cc0 1 0
1 spdx cc-by-4.0 spdx license identifier cc by 4 0
1 spdx cc-by-sa-4.0 spdx license identifier cc by sa 4 0
1 spdx cc-by-nc-4.0 spdx license identifier cc by nc 4 0
1 spdx cc-by-nd-4.0 spdx license identifier cc by nd 4 0
1 spdx cc-by-nc-sa-4.0 spdx license identifier cc by nc sa 4 0
1 spdx cc-by-nc-nd-4.0 spdx license identifier cc by nc nd 4 0
1 spdx ofl-1.1 spdx license identifier ofl 1 1
1 spdx python-2.0 spdx license identifier (python|psf) 2 0
1 spdx postgresql spdx license identifier postgresql
1 spdx ncsa spdx license identifier ncsa
2 apache apache-2.0 (under )?(the )?apache (software )?license( version| v)? ?2( 0)?
2 apache apache-2.0 apache 2 0 licen[cs]ed?
2 apache apache-1.1 (the )?apache (software )?license( version)? 1 1
2 apache apache-1.0 (the )?apache (software )?license( version)? 1 0
2 affero agpl-3.0-or-later gnu affero general public license( as published by the free software foundation)? (either )?version 3 (of the license )?or (at your option )?any later version
2 affero agpl-3.0 (gnu )?affero general public license( version| v)? ?3( 0)?
2 affero agpl-1.0 affero general public license( version)? 1( 0)?
2 lesser lgpl-3.0-or-later (gnu )?lesser general public license( as published by the free software foundation)? (either )?version 3 (of the license )?or (at your option )?any later version
2 lesser lgpl-3.0 (gnu )?lesser general public license( version| v)? ?3( 0)?
2 lesser lgpl-2.1-or-later (gnu )?lesser general public license( as published by the free software foundation)? (either )?version 2 1 (of the license )?or (at your option )?any later version
2 lesser lgpl-2.1 (gnu )?lesser general public license( version| v)? ?2 1
2 library lgpl-2.0 (gnu )?library general public license( version| v)? ?2( 0)?
2 general gpl-3.0-or-later (gnu )?general public license( as published by the free software foundation)? (either )?version 3 (of the license )?or (at your option )?any later version
2 general gpl-3.0 (gnu )?general public license( as published by the free software foundation)?( version| v)? ?3( 0)?
2 general gpl-2.0-or-later (gnu )?general public license( as published by the free software foundation)? (either )?version 2 (of the license )?or (at your option )?any later version
2 general gpl-2.0 (gnu )?general public license( as published by the free software foundation)?( version| v)? ?2( 0)?
2 general gpl-1.0 (gnu )?general public license( version)? 1( 0)?
2 gplv3 gpl-3.0 (gnu )?gplv3
2 gplv2 gpl-2.0 (gnu )?gplv2
2 gpl gpl-3.0 gpl( version| v)? ?3( 0)?
2 gpl gpl-2.0 gpl( version| v)? ?2( 0)?
2 lgplv3 lgpl-3.0 (gnu )?lgplv3
2 lgpl lgpl-3.0 lgpl( version| v)? ?3( 0)?
2 lgpl lgpl-2.1 lgpl( version| v)? ?2 1
2 agplv3 agpl-3.0 (gnu )?agplv3
2 agpl agpl-3.0 agpl( version| v)? ?3( 0)?
2 free gfdl-1.3 gnu free documentation license( version)? 1 3
2 free gfdl-1.2 gnu free documentation license( version)? 1 2
2 free gfdl-1.1 gnu free documentation license( version)? 1 1
2 mozilla mpl-2.0 mozilla public license( version| v)? ?2( 0)?
2 mozilla mpl-1.1 mozilla public license( version| v)? ?1 1
2 mozilla mpl-1.0 mozilla public license( version| v)? ?1 0
2 eclipse epl-2.0 eclipse public license( version| v)? ?2( 0)?
2 eclipse epl-1.0 eclipse public license( version| v)? ?1( 0)?
2 eclipse edl-1.0 eclipse distribution license( version| v)? ?1( 0)?
2 distribution cddl-1.1 common development and distribution license( version)? 1 1
2 distribution cddl-1.0 common development and distribution license( version)? 1 0
2 common cpl-1.0 common public license( version)? 1 0
2 european eupl-1.2 european union public licen[cs]e( version| v)? ?1 2
2 european eupl-1.1 european union public licen[cs]e( version| v)? ?1 1
2 boost bsl-1.0 boost software license( version)? 1 0
2 artistic artistic-2.0 artistic license( version)? 2 0
2 artistic artistic-1.0 artistic license( version)? 1 0
2 academic afl-3.0 academic free license( version| v)? ?3( 0)?
2 academic afl-2.1 academic free license( version| v)? ?2 1
2 open osl-3.0 open software license( version| v)? ?3( 0)?
2 microsoft ms-pl microsoft public license
2 microsoft ms-rl microsoft reciprocal license
2 sil ofl-1.1 sil open font license( version)? 1 1
2 sil ofl-1.0 sil open font license( version)? 1 0
2 database odbl-1.0 open (data commons open )?database license( version| v)? ?1 0
2 commons odc-by-1.0 open data commons attribution license( version| v)? ?1 0
2 commons pddl-1.0 open data commons public domain dedication and licen[cs]e
2 zope zpl-2.1 zope public license( version)? 2 1
2 php php-3.01 php license( version)? 3 01
2 python psf-2.0 python software foundation license( version)? 2( 0)?
2 business busl-1.1 business source license( version)? 1 1
2 sspl sspl-1.0 (server side public license )?sspl( version| v)? ?1( 0)?
2 side sspl-1.0 server side public license( version| v)? ?1( 0)?
2 elastic elastic-2.0 elastic license( version)? 2 0
2 cecill cecill-2.1 cecill( license)?( version| v)? ?2 1
2 mulan mulanpsl-2.0 mulan permissive software license( version| v)? ?2
2 llama llama-2 llama 2 community license( agreement)?
2 llama llama-3 llama 3( [0-9])? community license( agreement)?
2 openrail openrail (creativeml |bigscience )?openrail( m| s)?( license)?
2 cc cc-by-nc-sa-4.0 cc by nc sa 4 0
2 cc cc-by-nc-nd-4.0 cc by nc nd 4 0
2 cc cc-by-nc-4.0 cc by nc 4 0
2 cc cc-by-nd-4.0 cc by nd 4 0
2 cc cc-by-sa-4.0 cc by sa 4 0
2 cc cc-by-4.0 cc by 4 0
2 cc cc-by-nc-sa-3.0 cc by nc sa 3 0
2 cc cc-by-nc-nd-3.0 cc by nc nd 3 0
2 cc cc-by-nc-3.0 cc by nc 3 0
2 cc cc-by-nd-3.0 cc by nd 3 0
2 cc cc-by-sa-3.0 cc by sa 3 0
2 cc cc-by-3.0 cc by 3 0
2 cc cc-by-sa-2.5 cc by sa 2 5
2 cc cc-by-sa-2.0 cc by sa 2 0
2 cc cc-by-2.5 cc by 2 5
2 cc cc-by-2.0 cc by 2 0
2 creative cc-by-nc-sa-4.0 creative commons attribution non ?commercial share ?alike( international)?( license)? 4 0
2 creative cc-by-nc-nd-4.0 creative commons attribution non ?commercial no ?deriv(ative)?s( international)?( license)? 4 0
2 creative cc-by-nc-4.0 creative commons attribution non ?commercial( international)?( license)? 4 0
2 creative cc-by-nd-4.0 creative commons attribution no ?deriv(ative)?s( international)?( license)? 4 0
2 creative cc-by-sa-4.0 creative commons attribution share ?alike( international)?( license)? 4 0
2 creative cc-by-4.0 creative commons attribution( international)?( license)? 4 0
2 creative cc-by-nc-sa-3.0 creative commons attribution non ?commercial share ?alike( unported)?( license)? 3 0
2 creative cc-by-nc-3.0 creative commons attribution non ?commercial( unported)?( license)? 3 0
2 creative cc-by-sa-3.0 creative commons attribution share ?alike( unported)?( license)? 3 0
2 creative cc-by-3.0 creative commons attribution( unported)?( license)? 3 0
2 cc0 cc0-1.0 cc0( 1 0)?( universal)?
2 creative cc0-1.0 creative commons (zero|cc0)( v?1 0)?( universal)?
2 creativecommons cc-by-nc-sa-4.0 creativecommons org licenses by nc sa 4 0
2 creativecommons cc-by-nc-nd-4.0 creativecommons org licenses by nc nd 4 0
2 creativecommons cc-by-nc-4.0 creativecommons org licenses by nc 4 0
2 creativecommons cc-by-nd-4.0 creativecommons org licenses by nd 4 0
2 creativecommons cc-by-sa-4.0 creativecommons org licenses by sa 4 0
2 creativecommons cc-by-4.0 creativecommons org licenses by 4 0
2 creativecommons cc-by-sa-3.0 creativecommons org licenses by sa 3 0
2 creativecommons cc-by-3.0 creativecommons org licenses by 3 0
2 creativecommons cc0-1.0 creativecommons org publicdomain zero 1 0
2 bsd bsd-2-clause (bsd 2 clause|2 clause bsd|simplified bsd)( license)?
2 freebsd bsd-2-clause freebsd license
2 bsd bsd-3-clause (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
2 bsd bsd-4-clause (bsd 4 clause|4 clause bsd|original bsd)( license)?
2 bsd 0bsd (zero clause bsd|bsd zero clause|bsd 0 clause)( license)?
3 granted mit permission is hereby granted free of charge to any person obtaining a copy of this software
3 noninfringement mit warranties of merchantability fitness for a particular purpose and noninfringement
3 permission isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3 permission hpnd permission to use copy modify and distribute this software and its documentation for any purpose
3 redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
3 redistributions bsd redistributions of source code must retain the above copyright notice
3 redistributions bsd redistributions in binary form must reproduce the above copyright notice
3 endorse bsd-3-clause may be used to endorse or promote products derived from this software without specific prior written permission
3 advertising bsd-4-clause all advertising materials mentioning features or use of this software must display
3 misrepresented zlib the origin of this software must not be misrepresented
3 altered zlib altered source versions must be plainly marked as such
3 apache apache-2.0 you may not use this file except in compliance with the license you may obtain a copy of the license at (http |https )?www apache org licenses license 2 0
3 compliance apache you may not use this file except in compliance with the license
3 redistribute gpl you can redistribute it and or modify it under the terms of the gnu general public license
3 redistribute lgpl you can redistribute it and or modify it under the terms of the gnu lesser general public license
3 redistribute agpl you can redistribute it and or modify it under the terms of the gnu affero general public license
3 gnu gpl you should have received a copy of the gnu general public license
3 gnu lgpl you should have received a copy of the gnu lesser general public license
3 mozilla mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
3 incompatible mpl-2.0 this source code form is incompatible with secondary licenses
3 eclipse epl this program and the accompanying materials are made available under the terms of the eclipse public license
3 boost bsl-1.0 distributed under the boost software license
3 unencumbered unlicense this is free and unencumbered software released into the public domain
3 unlicense unlicense (http |https )?unlicense org
3 fuck wtfpl do what the fuck you want to public license
3 beer beerware the beer ware license
3 perl perl-5 under the same terms as perl itself
3 dedicated public-domain (has been )?dedicated to the public domain
3 dedicate public-domain dedicate any and all copyright interest in (the|this) software to the public domain
3 waived public-domain waived all copyright and related (and|or) neighboring rights
3 reproduced proprietary no part of this (publication|book|work|document) may be reproduced
3 transmitted proprietary (reproduced )?distributed or transmitted in any form or by any means
3 prohibited proprietary (unauthori[sz]ed )?(copying|reproduction)( or distribution)? (of this (file|work) )?is (strictly )?prohibited
3 unauthorized proprietary unauthorized copying of this file via any medium is strictly prohibited
3 confidential proprietary proprietary and confidential
3 confidential proprietary confidential and proprietary
3 evaluation evaluation for evaluation purposes only
3 noncommercial non-commercial for (personal and )?noncommercial use only
3 commercial non-commercial for (personal and )?non commercial (use|purposes) only
3 commercial non-commercial not for commercial use
3 commercial non-commercial commercial use is (strictly )?prohibited
3 research research-only for research (purposes|use) only
3 educational educational-only for educational (purposes|use) only
3 derivative no-derivatives no derivative works (are )?(allowed|permitted)
3 attribution attribution attribution is required
3 permission permission (reprinted|reproduced|used) (with|by) permission( of)?
3 crown crown-copyright crown copyright
3 government ogl-3.0 open government licen[cs]e v3 0
3 government ogl open government licen[cs]e
3 government us-government work of the (united states|u s) government
4 mit mit (the |under (the )?)?mit licen[cs]ed?
4 expat mit expat licen[cs]e
4 apache apache apache licen[cs]ed?
4 bsd bsd bsd (style )?licen[cs]ed?
4 isc isc isc licen[cs]ed?
4 zlib zlib zlib( libpng)? licen[cs]e
4 gnu gpl gnu gpl
4 gpl gpl gpl licen[cs]ed?
4 lesser lgpl (gnu )?lesser general public licen[cs]e
4 lgpl lgpl (gnu )?lgpl
4 affero agpl (gnu )?affero general public licen[cs]e
4 agpl agpl (gnu )?agpl
4 gfdl gfdl gfdl
4 documentation gfdl gnu free documentation licen[cs]e
4 mozilla mpl mozilla public licen[cs]e
4 eclipse epl eclipse public licen[cs]e
4 artistic artistic artistic licen[cs]e
4 postgresql postgresql postgresql licen[cs]e
4 openssl openssl openssl licen[cs]e
4 ncsa ncsa (university of illinois )?ncsa open source licen[cs]e
4 w3c w3c w3c software (notice and )?licen[cs]e
4 unlicense unlicense the unlicense
4 wtfpl wtfpl wtfpl
4 creative creative-commons creative commons( licen[cs]e)?
4 cc cc-by-nc-sa cc by nc sa
4 cc cc-by-nc-nd cc by nc nd
4 cc cc-by-nc cc by nc
4 cc cc-by-nd cc by nd
4 cc cc-by-sa cc by sa
4 domain public-domain (in|into|is) (the )?public domain
4 copyright copyright copyright( c)?( ©)? (19|20)[0-9][0-9]
4 © copyright ©( copyright)? (19|20)[0-9][0-9]
4 reserved reserved (some|no) rights reserved
4 vorbehalten reserved alle rechte vorbehalten
4 réservés reserved tous droits réservés
4 reservados reserved todos los derechos reservados
4 riservati reserved tutti i diritti riservati
"""
