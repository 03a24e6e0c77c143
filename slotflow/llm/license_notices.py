"""Phrases and notice templates for license detection. Matching ignores case and punctuation."""

# Exact phrases and their labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License names and standard notice sentences, by label. Templates that differ from another license's by a single word
# are limited to seven words, so that the default threshold requires a full match.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "bsd": (
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": (
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
