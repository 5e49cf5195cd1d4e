"""Default phrases and notice templates for the license scanner."""

# Maps each phrase to the label assigned when its words appear consecutively in a text.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common license names and excerpts from their standard notices, keyed by label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0-1.0": ["CC0 1.0"],
    "gnu-copyleft": [
        "is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "mpl-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
