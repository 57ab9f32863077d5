"""Names and standard notices of common licenses, as published by their stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license.

    A span matches if it contains at least a ``min_coverage`` fraction of the words in ``wording``,
    in order, and every word of ``essential``, the phrase that distinguishes it from related
    licenses.
    """

    label: str
    wording: str
    min_coverage: float = 1.0
    essential: str = ""


def _notice_template(label: str, essential: str, wording: str) -> LicenseTemplate:
    return LicenseTemplate(label, wording, 0.6, essential)


# The four most common license names.
BASE_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Additional names and tags, which also require an exact word match.
OTHER_PHRASES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard notices, fuzzy-matched to tolerate edits.
NOTICES = (
    _notice_template(
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    _notice_template(
        "apache",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        _notice_template(
            label,
            name,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} License as published by the Free Software Foundation",
        )
        for label, name in (
            ("gpl", "GNU General Public"),
            ("lgpl", "GNU Lesser General Public"),
            ("agpl", "GNU Affero General Public"),
        )
    ),
    _notice_template(
        "bsd",
        "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    _notice_template(
        "isc",
        "with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    _notice_template(
        "mpl",
        "Source Code Form",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    _notice_template(
        "unlicense",
        "free and unencumbered",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
