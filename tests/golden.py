"""A synthetic six-product dump whose expected results were all computed by hand."""

from __future__ import annotations

import gzip
from pathlib import Path

P0 = "0000000000"
P1 = "000000001X"
P2 = "0000000002"
P3 = "0000000003"
P4 = "B000000004"
P5 = "0000000005"

GOLDEN_DUMP = """\
# Synthetic product metadata
Total items: 6

Id:   0
ASIN: 0000000000
  discontinued product

Id:   1
ASIN: 000000001X
  title: Café: "Night", Day
  group: Book
  salesrank: 500
  similar: 5  0000000002  0000000003  0000000000  B000000004  ZZZZZZZZZZ
  categories: 2
   |Books[1]|Subjects[2]|Cooking[3]
   |Books[1]|Subjects[2]|Travel[4]
  reviews: total: 8  downloaded: 6  avg rating: 3.5
    2001-7-4  cutomer: C1  rating: 5  votes:  10  helpful:   1
    2001-7-4  cutomer: C2  rating: 2  votes:   3  helpful:   3
    2001-12-25  cutomer: C1  rating: 5  votes:   4  helpful:   4
    2002-1-9  cutomer: C3  rating: 1  votes:   7  helpful:   2
    2002-1-9  cutomer: C4  rating: 4  votes:   0  helpful:   0
    2002-1-9  cutomer: C4  rating: 4  votes:   0  helpful:   0

Id:   2
ASIN: 0000000002
  title: Id: A Field Guide
  group: Book
  salesrank: 20
  similar: 1  000000001X
  categories: 1
   |Books[1]|Subjects[2]|Cookery[3]
  reviews: total: 1  downloaded: 1  avg rating: 3
    2003-3-3  cutomer: C2  rating: 3  votes:  11  helpful:   0

Id:   3
ASIN: 0000000003
  title: Strings
  group: Music
  salesrank: -1
  similar: 0
  categories: 1
   |[5]|Doe, Sam [guitar][6]
  reviews: total: 1  downloaded: 1  avg rating: 4
    2004-10-1  cutomer: C1  rating: 4  votes:   2  helpful:   2

Id:   4
ASIN: B000000004
  title: Maze Kit
  group: Video Games
  salesrank: 500
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   5
ASIN: 0000000005
  title:
  group: Book
  salesrank: 20
  similar: 1  YYYYYYYYYY
  categories: 1
   |Books[1]|Subjects[2]
  reviews: total: 0  downloaded: 0  avg rating: 0"""


def write_dump(path: Path, text: str = GOLDEN_DUMP) -> str:
    """Write the text as Latin-1, gzip-compressed if the path ends in ``.gz``."""
    data = text.encode("latin-1")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)
