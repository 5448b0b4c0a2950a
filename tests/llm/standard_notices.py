"""Standard license headers as they appear in source files. Copyright holders and project names are fictional."""

_GNU_TEMPLATE = """This {0} is free software; you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation; either version {2} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1}General Public License for more details.

You should have received a copy of the GNU {1}General Public License
along with this {0}; if not, {3}"""
_FSF_ADDRESS_CLAUSE = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
_GNU_URL_CLAUSE = "see <https://www.gnu.org/licenses/>."

_BSD_TEMPLATE = """Copyright (c) 2020 Example Works. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"""
_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Works nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

NOTICES = {
    "GPL-2.0": _GNU_TEMPLATE.format("program", "", "2", _FSF_ADDRESS_CLAUSE),
    "GPL-3.0": _GNU_TEMPLATE.format("program", "", "3", _GNU_URL_CLAUSE),
    "LGPL-2.1": _GNU_TEMPLATE.format("library", "Lesser ", "2.1", _FSF_ADDRESS_CLAUSE),
    "LGPL-3.0": _GNU_TEMPLATE.format("program", "Lesser ", "3", _GNU_URL_CLAUSE),
    "AGPL-3.0": _GNU_TEMPLATE.format("program", "Affero ", "3", _GNU_URL_CLAUSE),
    "BSD-2-Clause": _BSD_TEMPLATE.format(""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(_NO_ENDORSEMENT_CLAUSE),
    "MIT": """MIT License

Copyright (c) 2020 Example Works

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """Copyright 2020 Example Works. All Rights Reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
}
