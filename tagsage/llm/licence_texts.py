"""Wording by which licences are recognised, in lower or upper case alike."""

#: Short phrases that name a licence wherever they stand.
PHRASES = [
    ("mit", "under the MIT license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "CC BY NC"),
]

#: Notices and licence texts, recognised in part and with small changes: the label,
#: the wording, and words of it without which it is another licence.
TEMPLATES: list[tuple[str, ...]] = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("mit", "Released under the MIT License.", "MIT"),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License."""),
    ("apache-2", "Licensed under the Apache License, Version 2.0.", "Apache License Version 2"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies."""),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work."""),
    ("cc0", "This work is licensed under CC0 1.0 Universal.", "CC0"),
]

#: Versions of the GNU licences: label, name, version.
GNU = [
    ("gpl-2", "GNU General Public License", "2"), ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"), ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
]
for label, name, version in GNU:
    TEMPLATES += [
        (label, f"""This program is free software: you can redistribute it and/or modify it under the terms of
            the {name} as published by the Free Software Foundation, either version {version} of the License,
            or (at your option) any later version.""", name, f"version {version} of"),
        (label, f"This work is licensed under the {name}, version {version}.", name, f"version {version}"),
    ]

#: Creative Commons licences: label and name.
CREATIVE_COMMONS = [
    ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]
for label, name in CREATIVE_COMMONS:
    short = label.upper().replace("CC-", "CC ")
    for version, region in [("4.0", "International"), ("3.0", "Unported")]:
        TEMPLATES += [
            (label, f"This work is licensed under a Creative Commons {name} {version} {region} License.", f"{name} {version}"),
            (label, f"Licensed under {short} {version}.", f"{short} {version}"),
        ]
