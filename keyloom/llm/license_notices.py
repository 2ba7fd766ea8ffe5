"""Common license notices, used as templates for ``licenses.scan_licenses``."""

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.licenses import NO_LICENSE

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Standard notice text, keyed by SPDX identifier.
_FULL_NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Name and version of each GNU license, substituted into the shared notice template below.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_GNU_NOTICE_TEMPLATE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License"
)

# One-line license statements.
_SHORT_NOTICES = (
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("MIT", "under the MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    (NO_LICENSE, "All rights reserved"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _generate_creative_commons_notices() -> Iterator[tuple[str, str]]:
    for (terms, name), version in product(
        _CREATIVE_COMMONS.items(), ("2.0", "2.5", "3.0", "4.0")
    ):
        full_name = name if version == "4.0" else name.replace("Derivatives", "Derivs")
        yield f"CC-{terms}-{version}", f"CC {terms} {version}"
        yield f"CC-{terms}-{version}", f"Commons {full_name} {version}"


NOTICES = (
    *_FULL_NOTICES.items(),
    *(
        (spdx_id, _GNU_NOTICE_TEMPLATE.format(*args))
        for spdx_id, args in _GNU_LICENSES.items()
    ),
    *_SHORT_NOTICES,
    *_generate_creative_commons_notices(),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in (*_FULL_NOTICES, *_GNU_LICENSES, "CC0-1.0")
    ),
)


def create_notices_df(spark: SparkSession) -> DataFrame:
    """Return ``NOTICES`` as a ``(license, text)`` DataFrame."""
    notices_json = json.dumps(
        [{"license": name, "text": text} for name, text in NOTICES]
    )
    rows = F.from_json(
        F.lit(notices_json), "array<struct<license: string, text: string>>"
    )
    return spark.sql("SELECT 1").select(F.inline(rows))
