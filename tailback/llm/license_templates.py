"""License declaration templates and hard negatives for the license classifier."""


def _declaration_templates(*names: str) -> tuple[str, ...]:
    prefixes = (
        "licensed under",
        "released under",
        "distributed under",
        "available under",
    )
    return tuple(f"{prefix} {name}" for name in names for prefix in prefixes)


def _creative_commons_templates(code: str, title: str) -> tuple[str, ...]:
    names = (
        f"CC {code} 4.0",
        f"CC {code} 3.0",
        f"a Creative Commons {title} 4.0 License",
    )
    return *_declaration_templates(*names), f"creativecommons.org/licenses/{code}/4.0"


def _gnu_templates(code: str, title: str) -> tuple[str, ...]:
    return (
        *_declaration_templates(f"the {title}", f"the GNU {code}"),
        f"This work is licensed under the {title}, version 3.",
        f"SPDX-License-Identifier: {code}-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {title} as published by the Free Software Foundation",
    )


# Common short declarations and the start of the published standard notice, by license family.
TEMPLATES = {
    "mit": (
        *_declaration_templates("the MIT License"),
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        *_declaration_templates(
            "the Apache License", "the Apache License, Version 2.0"
        ),
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "bsd": (
        *_declaration_templates("the BSD License", "the BSD 3-Clause License"),
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "isc": (
        *_declaration_templates("the ISC License"),
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mpl": (
        *_declaration_templates("the Mozilla Public License"),
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "gpl": _gnu_templates("GPL", "GNU General Public License"),
    "lgpl": _gnu_templates("LGPL", "GNU Lesser General Public License"),
    "agpl": _gnu_templates("AGPL", "GNU Affero General Public License"),
    "cc-by": _creative_commons_templates("BY", "Attribution"),
    "cc-by-sa": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": (
        *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
        *_creative_commons_templates(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ),
        *_creative_commons_templates(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    "public-domain": (
        *_declaration_templates("CC0 1.0", "the Unlicense"),
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that resemble the templates but do not declare any of the license families above.
HARD_NEGATIVES = (
    "The restaurant is licensed under the rules of the city.",
    "The prisoner was released under the terms of the treaty.",
    "The report was released under the Freedom of Information Act.",
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This font is licensed under the Open Font License.",
    "This work is licensed under the Artistic License, version 2.",
    "Released under the zlib License.",
    "Available under a commercial license.",
    "SPDX-License-Identifier: EUPL-1.2",
    "You may not drive without a license.",
    "A professor at MIT published the source of the program.",
    "Wir fahren mit dem Zug, alle Rechte bleiben hier.",
    "The Apache server is free software, now in version 2.0.",
    "The garden is open to the general public, free of charge.",
    "All seats are reserved, and the rights of all persons are respected.",
    "The House of Commons met to discuss creative work.",
    "The GNU compiler runs on BSD, and so does Mozilla.",
    "The domain of this function is public.",
    "Permission to use the hall is granted by the foundation.",
)
