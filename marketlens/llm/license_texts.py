"""Wordings of common licences, their notices and one-line statements, by SPDX name.

Braces hold the words that tell a licence from others: its name and version.
``full_licenses`` holds whole licence texts, verbatim, one file for each name.
"""

from importlib import resources

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

TEMPLATES = [
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "This project is licensed under the terms of the {MIT license}."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
General Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at your
option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the {GNU
General Public License} as published by the Free Software Foundation; either {version 2} of the License, or (at your
option) any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the {GNU
Lesser General Public License} as published by the Free Software Foundation; either {version 2.1} of the License, or
(at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", _BSD_GRANT + """ 3. {Neither the name} of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
Affero General Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at
your option) any later version."""),
    ("LGPL-3.0", """This library is free software: you can redistribute it and/or modify it under the terms of the {GNU
Lesser General Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at
your option) any later version."""),
    ("CC0-1.0", """To the extent possible under law, the author has {waived all copyright} and related or neighboring
rights to this work."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the {Eclipse Public
License 2.0} which is available at https://www.eclipse.org/legal/epl-2.0"""),
    ("EPL-1.0", """All rights reserved. This program and the accompanying materials are made available under the terms of
the {Eclipse Public License v1.0} which accompanies this distribution"""),
]

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
# Names by which one-line statements call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    # These names alone do not say which version is meant.
    "BSD": ["BSD License"],
    **{short: [f"GNU {name} Public License"] for short, name in _GNU.items()},
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0", "CC0"],
    **{f"CC-{part}-4.0": [f"CC {part} 4.0", f"Creative Commons {name} 4.0"] for part, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    **{f"{short}-{version}": [f"GNU {_GNU[short]} Public License{join}{version.removesuffix('.0')}" for join in (", version ", " v")]
       + [f"GNU {_GNU[short]} Public License{join}{version}" for join in (", version ", " v")]
       + [f"{short}-{version}", f"{short}v{version.removesuffix('.0')}", f"GNU {short} v{version.removesuffix('.0')}"]
       for short, version in [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]},
}
TEMPLATES += [(spdx, f"{start} {{{name}}}") for spdx, names in NAMES.items() for name in names
              for start in ("Licensed under the", "Released under the", "Licensed under", "Released under", "under the terms of the")]

TEMPLATES += sorted((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8").replace("{", "(").replace("}", ")"))
                    for file in resources.files(__package__).joinpath("full_licenses").iterdir() if file.name.endswith(".txt"))
