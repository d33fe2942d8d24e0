"""Default notice templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The text of a notice and the license it identifies."""

    license: str
    text: str


# Creative Commons 4.0 license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common SPDX identifiers, which source files declare in a tag instead of a full notice.
_SPDX_IDENTIFIERS = (
    "AGPL-3.0",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.1",
    "LGPL-3.0",
    "MIT",
    "MPL-2.0",
    "Unlicense",
)

# Common one-line notices and the opening words of standard headers, labeled with SPDX identifiers where available.
STANDARD_TEMPLATES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    *(Template(f"CC-{short}-4.0", f"CC {short} 4.0") for short in _CREATIVE_COMMONS),
    *(
        Template(f"CC-{short}-4.0", f"Creative Commons {long} 4.0")
        for short, long in _CREATIVE_COMMONS.items()
    ),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("GPL-2.0", "GNU General Public License, version 2"),
    Template("GPL-3.0", "GNU General Public License, version 3"),
    Template(
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("MIT", "under the MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("Proprietary", "All rights reserved"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(Template(name, f"SPDX-License-Identifier: {name}") for name in _SPDX_IDENTIFIERS),
)
