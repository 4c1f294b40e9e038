"""Training data for the licence classifier."""

# Licence names and standard notices, keyed by licence family.
NOTICES = {
    "mit": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "apache": (
        "Apache License",
        "Apache-2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "Licensed under the GPL",
        "GPLv2",
        "GPLv3",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Licensed under the LGPL",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "Licensed under the AGPL",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Licensed under CC BY",
        "Creative Commons Attribution",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Licensed under CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivs",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal Public Domain Dedication",
        "Released into the public domain",
        "This work is in the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Hard negatives: sentences that share vocabulary with the notices but declare none of these licences.
NEGATIVE_SENTENCES = (
    "This work is licensed under the terms of a separate agreement.",
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Released under the Artistic License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Permission is granted to copy this document under the terms of the GNU Free Documentation License.",
    "SPDX-License-Identifier: Zlib",
    "See the license file for the terms and conditions.",
    "You need a driving license and the written permission of the owner.",
    "The library is open to the general public free of charge.",
    "The project began at MIT and was published by the foundation.",
    "The Apache server and the Mozilla browser run on BSD and GNU systems.",
    "All seats are reserved, and all persons have equal rights.",
    "The House of Commons debated creative work in the public interest.",
    "Version 3.0 of the program was released with source code and documentation.",
    "Use of this domain is subject to the following conditions.",
)

# N-grams consisting only of these words are excluded from the features.
STOP_WORDS = (
    *"a all an and any are as be by can for in into is it may more no not of on one or that the this to".split(),
    *"under v via with without you 0 1 2 3 4".split(),
)
