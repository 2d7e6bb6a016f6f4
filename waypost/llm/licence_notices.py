"""Labelled training data for the licence classifier."""

# Standard notice texts for each licence family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Released under the GNU LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "Released under the GNU AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Available under the CC BY 3.0 license.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Available under the CC BY-SA 3.0 license.",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "Available under the CC BY-ND 3.0 license.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Available under the CC BY-NC-ND 3.0 license.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ],
}

# Sentences that share vocabulary with the notices but do not declare any of these licences.
HARD_NEGATIVES = [
    "A driving license must be renewed every ten years.",
    "The restaurant is licensed under the liquor act of the state.",
    "Nurses are licensed under the terms of the health code.",
    "The prisoner was released under the terms of an amnesty.",
    "The album was released under the band's own label.",
    "They studied at MIT and later joined the MIT Media Lab.",
    "Wir fahren mit dem Zug und mit der Fähre.",
    "The Apache lived in the south west, and an Apache helicopter is named after them.",
    "Restart the Apache web server after installing version 2.0.",
    "The gnu is a large antelope, and the park is open to the general public.",
    "Compile it with the GNU toolchain, version 3 or later, on Linux or BSD.",
    "Mozilla released version 2.0 of its browser to the public.",
    "All seats are reserved, and all human rights must be respected.",
    "Send a copy by CC to the office in Raleigh, NC by 4.",
    "The House of Commons debated creative industries and international attribution of blame.",
    "Register a public domain name for the server.",
    "Permission is granted to park here free of charge.",
    "This program is free to attend, and this work is part of the project.",
    "See the license file for the terms and conditions.",
    "This work is licensed under a custom license; ask the author.",
    "Licensed under the Eclipse Public License, version 1.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License 2.0.",
    "SPDX-License-Identifier: Zlib",
    "Copyright law protects the rights of authors.",
]
