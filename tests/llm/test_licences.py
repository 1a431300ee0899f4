from vitrine.llm.licences import MIN_SIMILARITY, TEMPLATES, LicenceTemplates, dice, licence_notices, words

MIT = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 1000)


def test_bounds_lose_no_match():
    own = LicenceTemplates(TEMPLATES, MIN_SIMILARITY)
    cases = [text for _, text in TEMPLATES]
    cases += [" ".join(words(t)[k:]) for t in cases for k in (1, 2, 5)]
    cases += [t + " in the whole of it as of this" for t in cases] + ["the of and to", "all rights", "a"]
    for case in cases:
        found = words(case)
        scores = {name: max(
            dice(found, t) * own.names(k, found) for k, (n, t) in enumerate(own.templates) if n == name)
            for name, _ in own.templates}
        best = max(scores.values())
        match = own.best(found)
        assert (match is None) == (best < MIN_SIMILARITY)
        assert match is None or match[1] == best == scores[match[0]]


def test_notices_within_other_words():
    own = LicenceTemplates(TEMPLATES, MIN_SIMILARITY)
    cases = {
        "Licensed under the MIT License. See LICENSE in the project root for license information.": {"MIT": 0},
        "x\nThe parser, which is licensed under the terms of the MIT license. It reads files.": {"MIT": 1},
        "Our tool is, as said before,\nreleased under the BSD\n3-Clause License and runs anywhere": {"BSD-3-Clause": 1},
        "these pages are licensed under CC BY-NC-ND 4.0 unless they say otherwise": {"CC-BY-NC-ND-4.0": 0},
        "note that this work is licensed under the GNU General Public License, version 3 and no other one at "
        "all, whatever the files of other people may say about it": {"GPL-3.0": 0},
        "all of the rights of the work are licensed to the public under the terms of the day": {},
        f"{'word ' * 300}{MIT} {'word ' * 300}": {"MIT": 0},
    }
    assert {text: {name: line for name, (_, line) in own.scan(text).items()} for text in cases} == cases


def gnu(title, version, work="program", sign=";"):
    return (f"This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU "
            f"{title} as published by the Free Software Foundation{sign} either version {version} of the License, or "
            "(at your option) any later version.")


def test_related_licences_are_told_apart():
    own = LicenceTemplates(TEMPLATES, MIN_SIMILARITY)
    general = "General Public License"
    bsd = {name: max((t for n, t in TEMPLATES if n == name), key=len) for name in ("BSD-2-Clause", "BSD-3-Clause")}
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    cases = {
        gnu(general, 2): "GPL-2.0", gnu(general, 3, sign=":"): "GPL-3.0", gnu(f"Lesser {general}", 2.1, "library"): "LGPL-2.1",
        gnu(f"Lesser {general}", 3): "LGPL-3.0", gnu(f"Affero {general}", 3): "AGPL-3.0", gnu(general, 4): None,
        **{text: name for name, text in bsd.items()},
        commons.format("Attribution"): "CC-BY-4.0", commons.format("Attribution-NonCommercial"): "CC-BY-NC-4.0",
        commons.format("Attribution-ShareAlike"): "CC-BY-SA-4.0",
        commons.format("Attribution-NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1", "Licensed under CC BY-SA 3.0": None,
        "Licensed under the Apache License, Version 1.0": None,
    }
    for text, name in cases.items():
        # The notice alone, over several lines, and within other words.
        for form in (text, text.replace(", ", ",\n"), f"As we said before, {text} We hope you like it all the same"):
            assert set(own.scan(form)) == ({name} if name else set()), form


def test_notices_in_documents(docs_of):
    texts = [
        None, "", "prose\nReleased under the MIT License.\nmore prose",
        "x\n\n" + MIT.replace(". ", ".\n") + "\n\nother", "licensed under CC-BY-NC 4.0", "the " * 9000,
        "ALL RIGHTS RESERVED\nLicensed under the Apache License, Version 2.0", "a license to sing",
    ]
    rows = {(r.doc_id, r.licence, r.line) for r in licence_notices(docs_of(texts)).collect()}
    assert rows == {(2, "MIT", 1), (3, "MIT", 2), (4, "CC-BY-NC-4.0", 0),
                    (6, "LicenseRef-All-Rights-Reserved", 0), (6, "Apache-2.0", 1)}
    assert licence_notices(docs_of(texts).limit(0)).count() == 0
