"""License notice templates for detecting the license that a text declares."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One notice template for a license, which is identified by its SPDX id.

    ``keys`` are the keywords in ``wording`` that distinguish it from similar templates; a match must align them all.
    The search is anchored on the first keyword, which should ideally be a rare word.
    """

    license: str
    category: str
    keys: str
    wording: str


def _build_short_notice_templates(
    spdx_id: str, category: str, *aliases: tuple[str, str]
) -> list[LicenseTemplate]:
    """Build a license's SPDX tag template, plus an "under <name>" template for each (name, keywords) alias."""
    spdx_template = LicenseTemplate(
        spdx_id, category, spdx_id, f"SPDX-License-Identifier: {spdx_id}"
    )
    return [
        spdx_template,
        *(
            LicenseTemplate(spdx_id, category, keywords, f"under {name}")
            for name, keywords in aliases
        ),
    ]


def _build_gnu_templates(
    abbreviation: str, title: str, version: str
) -> list[LicenseTemplate]:
    short_version = version.removesuffix(".0")
    return _build_short_notice_templates(
        f"{abbreviation}-{version}",
        "copyleft",
        (
            f"the GNU {title} Public License, version {short_version}",
            f"GNU {title} {short_version}",
        ),
        (f"the {abbreviation} {short_version}", f"{abbreviation} {short_version}"),
        (f"the {abbreviation}v{short_version}", f"{abbreviation}v{short_version}"),
        (
            f"the terms of the GNU {title} Public License as published by the Free Software Foundation, either "
            f"version {short_version} of the License",
            f"GNU {title} {short_version}",
        ),
    )


def _build_creative_commons_templates(
    code: str, title: str, category: str
) -> list[LicenseTemplate]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _build_short_notice_templates(
            f"CC-{code}-{version}",
            category,
            (f"CC {code} {version}", f"CC {code} {version}"),
            (f"a Creative Commons {title} {version}", f"Commons {title} {version}"),
        )
    ]


# Opening passages of licenses whose full text is usually quoted without the license name.
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions"
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

LICENSE_TEMPLATES = (
    *_build_short_notice_templates(
        "MIT", "permissive", ("the MIT License", "MIT License")
    ),
    LicenseTemplate("MIT", "permissive", "sublicense", MIT_GRANT),
    *_build_short_notice_templates(
        "ISC", "permissive", ("the ISC License", "ISC License")
    ),
    LicenseTemplate("ISC", "permissive", "hereby fee", ISC_GRANT),
    *_build_short_notice_templates(
        "BSD-2-Clause", "permissive", ("the BSD 2-Clause License", "BSD 2")
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", "Redistribution", BSD_GRANT),
    *_build_short_notice_templates(
        "BSD-3-Clause", "permissive", ("the BSD 3-Clause License", "BSD 3")
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "Redistribution endorse",
        f"{BSD_GRANT} {BSD_THIRD_CLAUSE}",
    ),
    *_build_short_notice_templates(
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "Apache 2"),
        ("the Apache 2.0 License", "Apache 2"),
    ),
    *_build_short_notice_templates(
        "MPL-2.0", "copyleft", ("the Mozilla Public License, version 2.0", "Mozilla 2")
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla 2", MPL_NOTICE),
    *_build_gnu_templates("GPL", "General", "2.0"),
    *_build_gnu_templates("GPL", "General", "3.0"),
    *_build_gnu_templates("LGPL", "Lesser General", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General", "3.0"),
    *_build_gnu_templates("AGPL", "Affero General", "3.0"),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    *_build_short_notice_templates("CC0-1.0", "public_domain", ("CC0 1.0", "CC0")),
    LicenseTemplate("Unlicense", "public_domain", "unencumbered", UNLICENSE_GRANT),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "reserved",
        "All rights reserved.",
    ),
)
