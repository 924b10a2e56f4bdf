import math
import re
from collections import Counter

import pytest
from cases import prose

from dialsense.llm.licenses import TEMPLATES, find_licences, match_notices


def test_own_notice_before_nearest_licence_file(spark):
    mit = "Released under the MIT License."
    files = spark.createDataFrame([
        (1, "LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "readme.txt", prose(1, 50)),
        (3, "lib/COPYING", prose(2, 3) + "\n" + mit),
        (4, "lib/deep/er/code.py", None),
        (5, "lib/own.py", prose(3, 500) + "\nLicensed under CC BY-NC 4.0.\n" + prose(4, 500)),
        (6, "library/x", ""), (7, None, mit), (8, None, None), (8, None, None),
        (9, "lib/driver.py", "You need a licence to drive in most places of the world")],
        "doc_id long, path string, text string")
    rows = find_licences(files).collect()
    found = {r.doc_id: (r.licence, r.licensed_by) for r in rows}
    assert len(rows) == 10
    assert found == {
        1: ("Apache-2.0", "LICENSE"), 2: ("Apache-2.0", "LICENSE"), 3: ("MIT", "lib/COPYING"),
        4: ("MIT", "lib/COPYING"), 5: ("CC-BY-NC-4.0", "lib/own.py"), 6: ("Apache-2.0", "LICENSE"),
        7: ("MIT", None), 8: (None, None), 9: ("MIT", "lib/COPYING")}
    assert find_licences(files.limit(0)).count() == 0


def test_whole_texts_and_notices_up_to_the_version(spark):
    full = dict(TEMPLATES[-7:])
    # Made-up files around public licence texts.
    files = spark.createDataFrame([
        ("a/LICENSE", "Copyright 2020 Some Body\n\n" + full["MIT"], "MIT"),
        ("b/COPYING", full["GPL-3.0"], "GPL-3.0"), ("c/COPYING", full["GPL-2.0"], "GPL-2.0"),
        ("d/LICENSE", full["MPL-2.0"], "MPL-2.0"), ("e/LICENSE", full["LGPL-3.0"], "LGPL-3.0"),
        ("f/x.txt", "licensed under the terms of the GNU General Public License, version 3", "GPL-3.0"),
        ("g/x.txt", "Licensed under the\nApache License,\nVersion 2.0", "Apache-2.0"),
        ("h/x.py", "# Copyright 2020 Some Body\n# " + full["MIT"].replace("\n", "\n# ") + "\nx = 1", "MIT"),
        ("i/x.txt", prose(7, 90) + "\n" + full["MIT"] + prose(8, 90), "MIT")],
        "path string, text string, want string")
    found = {r.path: (r.licence, r.want) for r in find_licences(files).collect()}
    assert {p: v for p, v in found.items() if v[0] != v[1]} == {}


def test_long_headers_and_very_long_words(spark):
    # Made-up files: a licence line at the end of a long comment, and encoded data of one word around a notice.
    files = spark.createDataFrame([
        ("a.py", "# words of a header\n" * 9000 + "# Licensed under the Apache License, Version 2.0\nx = 1"),
        ("b.txt", "A" * 1_000_000 + " " + "Released under the MIT License. " + "B" * 1_000_000),
        ("c.txt", "x" * 500_000 + "licence" + "y" * 500_000 + " licence")], "path string, text string")
    assert {r.path: r.licence for r in find_licences(files).collect()} == {"a.py": "Apache-2.0", "b.txt": "MIT", "c.txt": None}


def test_cosines_equal_those_of_full_vectors(spark):
    notices = ["Released under the MIT License", "licensed under the GNU General Public License, version 3 or later",
               "a licence to drive", "Licensed under CC BY-SA 4.0.", prose(9, 40) + " license"]
    terms = lambda t: Counter(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", t.lower()))
    df = Counter(w for n in notices for w in terms(n))
    idf = lambda w: math.log((1 + len(notices)) / (1 + df[w])) + 1 if w in df else 1.0
    want = {}
    for notice in notices:
        own = {w: n * idf(w) for w, n in terms(notice).items()}
        for licence, text in TEMPLATES:
            other = {w: n * idf(w) for w, n in terms(text).items()}
            cosine = sum(own.get(w, 0) * x for w, x in other.items()) / math.hypot(*own.values()) / math.hypot(*other.values())
            if cosine >= .6 and 4 * sum(terms(notice).values()) >= sum(terms(text).values()):
                want[notice] = max(want.get(notice, (0, "")), (cosine, licence))
    got = match_notices(spark.createDataFrame([(n,) for n in notices], "notice string")).collect()
    assert {r.notice: (pytest.approx(r.cosine), r.licence) for r in got} == want and len(want) >= 3
