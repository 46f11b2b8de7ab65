"""Default templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a licence notice. ``required`` lists words a match must contain, to rule out similar passages."""

    license: str
    text: str
    required: str = ""


# Standard notices of common licences, as published by their stewards and labelled with SPDX identifiers.
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""


def _build_gnu_templates(
    spdx_id: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    required = f"GNU {name} {version}"
    return (
        LicenseTemplate(
            spdx_id, _GNU_NOTICE.format(name=name, version=version), required
        ),
        LicenseTemplate(
            spdx_id,
            f"licensed under the GNU {name} License, version {version}",
            required,
        ),
    )


def _build_cc_templates(code: str, name: str) -> tuple[LicenseTemplate, ...]:
    return (
        LicenseTemplate(
            f"CC-{code}-4.0", f"licensed under CC {code} 4.0", f"CC {code} 4"
        ),
        LicenseTemplate(
            f"CC-{code}-4.0",
            f"licensed under a Creative Commons {name} 4.0 International License",
            f"{name} 4",
        ),
    )


TEMPLATES = (
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "released under the MIT License", "MIT License"),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS),
    LicenseTemplate("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT, "endorse"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate(
        "MPL-2.0",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    *_build_gnu_templates("GPL-2.0", "General Public", "2"),
    *_build_gnu_templates("GPL-3.0", "General Public", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_build_cc_templates("BY", "Attribution"),
    *_build_cc_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_cc_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_cc_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_cc_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_build_cc_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
)
