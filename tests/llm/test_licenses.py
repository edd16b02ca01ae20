"""License texts, headers and notices against a plain computation of the cosine."""

import math
import re
from collections import Counter

from countwise.llm import licenses

FILES = "path string, text string"


def _commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.splitlines())


def test_full_license_texts_are_told_apart(spark):
    texts = dict(licenses.license_texts())
    files = [(f"{name}/LICENSE", f"Copyright 2020 Some Author\n\n{text}") for name, text in texts.items()]
    files += [(f"{name}/src/main.c", "int main() {}") for name in texts]
    headed = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
    files += [(f"{name}.py", _commented(texts[name], "#") + "\nimport os\n" * 300) for name in headed]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, FILES)).collect()}
    expected = {f"{name}/{file}": name for name in texts for file in ("LICENSE", "src/main.c")}
    assert found == expected | {f"{name}.py": name for name in headed}


def test_opening_lines_and_wrapped_notices(spark):
    texts = dict(licenses.license_texts())
    opened = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "MIT")
    files = [(name, "\n".join(texts[name].splitlines()[:6])) for name in opened]
    notice = """\
        /*
         * A made-up tool that counts things.
         *
         * This program is free software; you can redistribute it and/or modify
         * it under the terms of the GNU General Public License as published by
         * the Free Software Foundation; either version {} of the License, or
         * (at your option) any later version.
         */
        int main() {{}}"""
    files += [("two.c", notice.format(2)), ("three.c", notice.format(3)), ("plain.c", "int main() {}")]
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(files, FILES)).collect()}
    assert found == {name: name for name in opened} | {"two.c": "GPL-2.0", "three.c": "GPL-3.0"}


def test_cosines_equal_a_plain_computation(spark):
    pattern = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
    texts = dict(licenses.license_texts())
    mixed = [
        texts["MIT"] + "\nsome more words " * 3,
        texts["BSD-3-Clause"].replace("software", "work"),
        "released under the mit license by someone\nnothing here",
        " ".join(texts["GPL-3.0"].split()[::2]),
        "the " * 5000,
        "",
        None,
    ]
    lines = [set(pattern.findall(line.lower())) for text in mixed if text is not None for line in text.split("\n")]
    seen = Counter(word for line in lines for word in line)

    def vector(text):
        counts = Counter(pattern.findall(text.lower()))
        return {w: (1 + math.log(n)) * (1 + math.log((1 + len(lines)) / (1 + seen[w]))) for w, n in counts.items()}

    def cosine(a, b):
        a, b = vector(a), vector(b)
        lengths = math.prod(math.sqrt(sum(x * x for x in v.values())) for v in (a, b))
        return sum(x * b.get(w, 0) for w, x in a.items()) / lengths if lengths else 0.0

    expected = {}
    for number, text in enumerate(mixed):
        text = text or ""
        full = [(-cosine(text, t), name) for name, t in texts.items()]
        units = [*text.split("\n"), *re.split(r"\n[ \t]*\n", text)]
        short = [(-cosine(unit, t), name) for unit in units for name, t in licenses.NOTICES]
        best = next((m for m in (min(full), min(short)) if -m[0] >= licenses.MIN_COSINE), None)
        if best:
            expected[str(number)] = (best[1], round(-best[0], 6))
    files = spark.createDataFrame([(str(n), text) for n, text in enumerate(mixed)], FILES)
    found = {r.path: (r.license, round(r.cosine, 6)) for r in licenses.file_licenses(files).collect()}
    assert found == expected and len(found) >= 3
