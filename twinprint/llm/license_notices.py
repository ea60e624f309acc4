"""Templates of common license notices."""

# Public license notices and their common short forms, keyed by SPDX identifier.
NOTICES = {
    "AGPL-3.0": (
        "SPDX-License-Identifier: AGPL-3.0",
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "Apache-2.0": (
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "CC-BY-4.0": (
        "under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"
        " International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
        " License",
    ),
    "CC-BY-SA-4.0": (
        "under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": (
        "SPDX-License-Identifier: CC0-1.0",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "GPL-2.0": (
        "SPDX-License-Identifier: GPL-2.0",
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "SPDX-License-Identifier: GPL-3.0",
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "LGPL-2.1": (
        "SPDX-License-Identifier: LGPL-2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software"
        " Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "SPDX-License-Identifier: LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MPL-2.0": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
