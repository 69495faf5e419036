"""Text and notice templates for common public licences, keyed by SPDX identifier."""

# Names used for each licence in notices.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{key}-4.0": (
            f"CC {key} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        )
        for key, terms in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}

NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:"""

_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

# Distinctive paragraphs from each licence's text or standard file header.
PARAGRAPHS = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "LicenseRef-BSD-Family": _BSD,
    "BSD-3-Clause": """
        Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:""",
    "GPL-2.0": _GNU.format("General", 2),
    "GPL-3.0": _GNU.format("General", 3),
    "LGPL-3.0": _GNU.format("Lesser General", 3),
    "AGPL-3.0": _GNU.format("Affero General", 3),
}

TEMPLATES = (
    *PARAGRAPHS.items(),
    *(
        (name, f"SPDX-License-Identifier: {name}")
        for name in (*NAMES, "Unlicense", "Zlib")
    ),
    *(
        (identifier, notice.format(name))
        for identifier, names in NAMES.items()
        for name in names
        for notice in NOTICES
    ),
)
