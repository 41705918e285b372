"""Reference texts used to train the licence classifier and confirm its predictions."""

UNKNOWN = "unknown"

# Common names and identifiers for each licence family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD-style license",
        "New BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ),
    "EPL": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL-1.3"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("MIT License", "Expat License"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Format strings for sentences that commonly cite a licence by name.
CITATIONS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the accompanying file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright the authors. All rights reserved. Use of this source code is governed by the {}.",
    "You may copy, modify and share this software according to the {}.",
)

# Excerpts from each family's standard licence notices.
NOTICES = {
    "AGPL": (
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation""",
    ),
    "Apache": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    "BSD": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
        """Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.""",
    ),
    "EPL": (
        """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License""",
    ),
    "GFDL": (
        """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License""",
    ),
    "GPL": (
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "LGPL": (
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation""",
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
        """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "MPL": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one""",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the publisher. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced in any form without the prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    ),
}

# Negative examples: licences outside the listed families, and synthetic sentences that use licence
# vocabulary without granting a licence.
OTHER_NAMES = (
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "Open Font License",
    "Sample Public License 3.0",
)
OTHER_SENTENCES = (
    "She renewed her driving license at the public office.",
    "The general public was granted free entry to the library.",
    "The Apache helicopter landed under the bridge.",
    "The Apache web server was upgraded to version 2.4.",
    "He studied software and law at MIT.",
    "Sie kam mit dem Zug und blieb bis 3 Uhr.",
    "Version 2.0 was released today, and version 3 is planned for 4 May.",
    "All seats are reserved for members.",
    "Human rights apply to all people without restriction.",
    "The House of Commons praised the creative work of the international foundation.",
    "Please cc the authors by email and attach a copy of the file.",
    "A gnu is a lesser known antelope, seen here during the eclipse.",
    "Mozilla published new documentation for its source code.",
    "The domain is available to any person under these terms and conditions.",
    "The scores were 1.0, 2.1, 3.0 and 4.0.",
    "Permission to use the hall may be obtained free of charge.",
    "",
)
