"""License templates for the license scanner: standard notices and their common short forms."""

# SPDX identifier -> the license names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
_LICENSE_NAMES |= {
    f"{identifier}-or-later": [f"{name} or later", f"{name} or any later version"]
    for identifier, (name, *_) in _LICENSE_NAMES.items()
    if "GPL" in identifier
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)

_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)
_BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.",
)

# SPDX identifier -> the grant clause of its standard notice.
_GRANT_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0-or-later": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0-or-later": _GNU_NOTICE.format("General", "3"),
    "LGPL-3.0-or-later": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0-or-later": _GNU_NOTICE.format("Affero General", "3"),
    "LicenseRef-BSD": _BSD_NOTICE,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *(
        (identifier, f"{verb} {preposition} {name}")
        for identifier, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
        for preposition in ("under", "under the terms of")
    ),
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _LICENSE_NAMES
    ),
    *_GRANT_TEXTS.items(),
    *(
        (f"BSD-{n_clauses}-Clause", " ".join([_BSD_NOTICE, *clauses[:n_clauses]]))
        for n_clauses in (2, 3)
        for clauses in (_BSD_CLAUSES, [f"* {clause[3:]}" for clause in _BSD_CLAUSES])
    ),
)

# Patterns for a negation right before a notice, and for a suffix such as "or later" right after it.
NEGATION_PATTERN = (
    r"(\b(?:not|cannot|never|no\s+longer|neither|nor|formerly|previously)|n['’]t)"
    r"(?:[^\w.!?;]+(?:be|been|being|yet|\w+ly))*"
)
VERSION_SUFFIX_PATTERN = r"\+|-(?!only)\w+|[^\w.!?;]+or\W+(?:at your option\W+)?(?:any\W+)?(?:later|newer|higher)"

# Words that change what a notice permits. Like numbers, they must match the template exactly.
DISCRIMINATIVE_WORDS = (
    *("no", "not", "never", "only", "without", "except"),
    *(
        "apache",
        "bsd",
        "cc",
        "gnu",
        "isc",
        "mit",
        "mozilla",
        "affero",
        "lesser",
        "library",
    ),
    *("nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"),
)
