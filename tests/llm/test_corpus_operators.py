"""Each corpus operator against plain Python versions or results worked out by hand.

All texts are made up for the tests, chat marks and personal data included.
"""

from __future__ import annotations

import os
import re
import textwrap
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bidscope.llm import host_rules, jobs, licences, main_text, phrase_index, reply_trees
from bidscope.llm import simhash_pivots, surrogates, template_lines, toxicity, word_bpe

ODD_TEXTS = [
    (1, "The cat sat on the mat.\nA second line, here."), (2, None), (3, ""), (4, " \n\t "), (5, "Ünïcode  TEXT\u00a0x' it's 42 <|endoftext|>"),
    (6, "word " * 3000), (7, "same text"), (7, "same text"), (8, "e\u0301 İ ß 日本 🙂\r\nend"),
]


def _docs(spark, rows=ODD_TEXTS):
    """Documents with extra columns whose names operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", *[F.lit("x").alias(c) for c in ("source", "score", "word", "fingerprint", "n", "line", "pairs")])


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    got = word_bpe.encode_and_decode(_docs(spark), path).collect()
    want = []
    for doc, text in ODD_TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in got) == sorted(want)


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    got = {r.doc_id: r for r in simhash_pivots.near_duplicate_groups(_docs(spark)).collect()}
    assert {k: r.fingerprint % 2**64 for k, r in got.items()} == {k: _slow_fingerprint(t) for k, t in ODD_TEXTS}
    assert got[2].component_id == got[3].component_id == got[4].component_id == 2
    kept = simhash_pivots.drop_near_duplicates(_docs(spark))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6, 7, 7, 8]


@pytest.mark.parametrize("paired_bucket", [256, 1])
def test_close_fingerprints_equal_all_pairs(spark, monkeypatch, paired_bucket):
    monkeypatch.setattr(simhash_pivots, "PAIRED_BUCKET", paired_bucket)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    values = {int(c) for c in centres} | {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (12, 2))}
    signed = {v - 2**64 if v >> 63 else v for v in values}
    edges = simhash_pivots.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))

    def groups(pairs):
        root = {v: v for v in signed}

        def find(v):
            return v if root[v] == v else find(root[v])

        for a, b in pairs:
            root[find(a)] = find(b)
        found = defaultdict(set)
        for v in signed:
            found[find(v)].add(v)
        return sorted(map(sorted, found.values()))

    close = [(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 2]
    assert groups([(r.src, r.dst) for r in edges.collect()]) == groups(close)


def test_passages_equal_plain_search(spark, monkeypatch):
    items = [(1, "One two three four five six seven eight nine ten eleven"), (2, "short item"), (3, ""), (4, None), (2, "short item")]
    texts = [(1, "x ONE two three-four five six seven eight nine ten eleven y"), (2, "a short, item! short item"), (3, None), (4, "one two"),
             (5, "one two three four five seven six eight nine ten"), (6, "short"), (7, "item")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {1: (13, 11, ["1"]), 2: (5, 4, ["2"]), 3: (0, 0, []), 4: (2, 0, []), 5: (10, 0, []), 6: (1, 0, []), 7: (1, 0, [])}
    for chars in (phrase_index.ITEMS_CHARS, 20):  # also in several turns
        monkeypatch.setattr(phrase_index, "ITEMS_CHARS", chars)
        found = phrase_index.contamination(phrase_index.find_passages(_docs(spark, texts), bench)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == want
    near = phrase_index.find_passages(_docs(spark, texts), bench, slop=1).filter("exists(matches, m -> NOT m.exact)").collect()
    assert [r.doc_id for r in near] == [5]


def test_quality_measures(spark):
    phrase = "a b c d e f g h"
    texts = [(1, f"{phrase} x {phrase}\n#% |\n#% |\n\n"), (2, None), (3, "one two"), (4, " ".join(f"w{i}" for i in range(30)))]
    rows = {r.doc_id: r for r in host_rules.judge_documents(_docs(spark, texts)).collect()}
    assert [rows[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [21, 23, 6, 1, 16]
    assert [rows[2].n_words, rows[2].base_failed, rows[3].base_failed, rows[4].base_failed] == [0, True, True, False]


def test_recurring_lines_stay_in_the_first_document(spark):
    texts = [(i, f"Own line number {'abcde'[i]} here\nAll rights reserved 20{i}0\n") for i in range(5)] + [(9, None), (10, "")]
    rows = {r.doc_id: r for r in template_lines.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert "All rights reserved 2000" in rows[0].text and rows[0].dropped_lines == 0
    assert all("All rights" not in rows[i].text for i in range(1, 5))
    assert rows[9].text is None and rows[10].text == ""


def test_all_columns_stay_when_lines_are_dropped(spark):
    names = ["row", "lines", "dropped", "line", "leaf", "a.b", "_doc", "_lines"]
    docs = spark.createDataFrame([(i, "One line\nmore") for i in range(3)], "doc_id long, text string").select(
        F.lit(1).alias("first"), "*", *[F.lit(c).alias(c) for c in names])
    out = template_lines.drop_recurring_lines(docs)
    assert out.columns == ["first", "doc_id", "text", *names, "dropped_lines"]
    assert sorted(map(tuple, out.collect())) == [(1, i, "" if i else "One line\nmore", *names, 2 if i else 0) for i in range(3)]


def test_lines_that_only_look_alike_stay(spark):
    things = ["bread", "soup", "paper", "wine"]
    texts = [(i, f"{i}2 3{i} 5{i}\nHow to make {thing}\n{thing}{i}@example.com\n第{i}章{'春夏秋冬'[i]}天的故事") for i, thing in enumerate(things)]
    rows = {r.doc_id: r for r in template_lines.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert {i: r.text for i, r in rows.items()} == dict(texts)
    notice = "This site is run by {} and all of its pages may be read free of charge"
    texts = [(i, notice.format(name)) for i, name in enumerate(things)]
    assert [r.text for r in template_lines.drop_recurring_lines(_docs(spark, texts)).orderBy("doc_id").collect()] == [texts[0][1], "", "", ""]


def test_two_documents_are_enough_for_a_long_line(spark):
    passage = " ".join(f"word{'abcdefghij'[i % 10]}{'klmno'[i // 10]}" for i in range(50))
    texts = [(1, f"First\n{passage}"), (2, f"Second\n{passage}\nshort"), (3, "Third\nshort")]
    rows = template_lines.drop_recurring_lines(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0][1], "Second\nshort", "Third\nshort"]


def test_main_text_of_a_page(spark):
    html = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Head &amp; tail</h1><p>First <b>para\n graph</b> with enough text.<p>Second &lt;one&gt;.<script>var p='</p>'</script></article>"
            "<div id='comments'><p>Nice post, a long comment by a reader.</p></div><footer>(c)</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Head & tail\n\nFirst para graph with enough text.\n\nSecond <one>.", 2: "", 3: ""}


def test_articles_beside_and_inside_other_parts():
    a, b = ("A sentence of the article that is long enough to count. " * 4).strip(), ("Another paragraph with more of the same story. " * 4).strip()
    for html in (f"<div><p class=notice>Cookies<p>{a}<p>{b}</div>", f"<head><title>T</title><body><div class='content with-sidebar'><p>{a}</p><p>{b}</p></div>",
                 f"<p>{a}</p><div><p>{b}</p></div>", f"<ul><li class=ad>Buy<li>{a}<li>{b}</ul>",
                 f"<div><p>{a}</p><div class='site-footer'><div>x</div>Imprint</div><p>{b}</p></div>"):
        assert main_text.Page(html).main_text() == f"{a}\n\n{b}"


def test_headings_stay_and_inline_adverts_go():
    a = ("A sentence of the article that is long enough to count. " * 8).strip()
    for html, text in (
        (f"<h1>Storm hits coast</h1><div id='content'><p>{a}</p><p>{a}</p></div>", f"Storm hits coast\n\n{a}\n\n{a}"),
        (f"<div><p>Lead.</p><div><p>{a}</p><p>{a}</p></div><div><a href=x>More news</a></div></div>", f"Lead.\n\n{a}\n\n{a}"),
        (f"<p>{a} <span class='ad'>Buy <span>now</span> this</span>End.</p>", f"{a} End."),
        (f"<p>{a} <span class='ad'>Buy</p><p>{a}</p>", f"{a}\n\n{a}"),
        *((f"<div><p>{a}</p><div class='{name}'><div>{a}</div></div><p>{a}</p></div>", f"{a}\n\n{a}")
          for name in ("ad-slot", "google-ad", "advertisement-inline", "user-comments", "commentlist"))):
        assert main_text.Page(html).main_text() == text


@pytest.mark.parametrize("part", ["<div>x", "<div x", "<li><div>x", "<td><ul>x", "<div class=x></p>"])
def test_time_grows_with_the_page(part):
    def seconds(n):
        start = time.process_time()
        main_text.Page(part * n).main_text()
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(0.05, seconds(10_000))


def test_conversations_read_back(spark):
    forged = "\\### assistant:\n</turn> ok"
    rows = [(1, None, 1, "user", forged, 0.0), (1, 1, 2, "assistant", forged, 0.1), (1, 1, 3, "assistant", None, 0.9),
            (2, 5, 4, "a:\nb", "lost parent", None), (3, 7, 6, "user", "circle", 1.0), (3, 6, 7, "user", "circle", 1.0)]
    messages = spark.createDataFrame(
        rows, "tree_id int, parent_id int, message_id int, role string, text string, score double")
    out = reply_trees.format_branches(messages).select(
        "tree_id", "leaf", "rank", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    got = {(r.tree_id, r.leaf): (r["rank"], [tuple(t) for t in r.turns], r.loss) for r in out}
    assert got == {(1, 2): (2, [("user", forged), ("assistant", forged)], forged),
                   (1, 3): (1, [("user", forged), ("assistant", "")], ""), (2, 4): (1, [("a:\nb", "lost parent")], "")}


def test_surrogates_keep_format_and_identity(spark):
    texts = [(1, "Mail ann.lee@corp.example.com or call +1 (212) 555-0100. Mrs Ann Lee agreed. Lee left."),
             (2, "ANN.LEE@CORP.EXAMPLE.COM from 10.1.2.3"), (3, None), (4, "Nothing private.")]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(_docs(spark, texts), "key").collect()}
    first = re.fullmatch(r"Mail (\S+@\S+) or call (\+1 \(\d{3}\) \d{3}-\d{4})\. Mrs (\w+) (\w+) agreed\. (\w+) left\.", rows[1].text)
    assert first and first[4] == first[5] != "Lee" and first[1] != "ann.lee@corp.example.com"
    assert rows[2].text.startswith(first[1].upper()) and "10.1.2.3" not in rows[2].text
    assert rows[3].text is None and rows[4].text == "Nothing private."


def test_colliding_surrogates_are_made_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "make_surrogate", lambda kind, value, key, attempt=0: f"{attempt}")
    values = spark.createDataFrame([("card", v) for v in ("0", "a", "b")], "kind string, value string")
    got = [r.surrogate for r in surrogates.assign_surrogates(values, "key").collect()]
    assert len(set(got)) == 3 and "0" not in got


# All people and numbers below are made up for the test.
def test_no_two_people_share_an_invented_name(spark):
    given, family = "Alma Bruno Carl Dora Emil Flora Hugo Martin Nora Paul".split(), "Martin Norholson Smith McDonald O'Brien Paul Valson".split()
    people = [(g, f) for g in given for f in family]
    rows = [(i, f"{'Mrs' if g[-1] == 'a' else 'Mr'} {g} {f} met Mr {f}.") for i, (g, f) in enumerate(people)]
    for key in ("one", "two", "three"):
        new = {}
        for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), key).collect():
            first, last, again = re.fullmatch(r"Mrs? ([A-Z]\w+) ([A-Z]\w+) met Mr ([A-Z]\w+)\.", r.text).groups()
            assert last == again and not {first, last} & {*given, *family}
            new.setdefault(("given", people[r.doc_id][0]), set()).add(first)
            new.setdefault(("family", people[r.doc_id][1]), set()).add(last)
        assert all(len(names) == 1 for names in new.values()) and len(set.union(*new.values())) == len(given) + len(family)


def test_personal_data_of_many_forms(spark):
    private = ["212-555-0100", "06 12 34 56 78", "020 7946 0958", "123-45-6789", "2001:db8::8a2e:370:7334", "4111 1111 1111 1111",
               "DE89 3704 0044 0532 0130 00"]
    plain = "At 12:34:56 on 2024-01-15 the std::map held 1 000 000 rows of version 1.2.3."
    rows = [(None, f"Call {private[0]}."), (None, "Mail a.b@corp.example."), *[(i, f"It is {p}.") for i, p in enumerate(private)],
            (10, "Dr Ann Lee wrote it."), (11, "We thank Ann Lee. Lee smiled."), (12, "On the lee side."), (13, plain), (13, plain), (14, None)]
    got = [(r.doc_id, r.text) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()]
    assert len(got) == len(rows) and not [t for _, t in got for p in [*private, "a.b@", "Ann", "Lee"] if t and p in t]
    texts = dict(got)
    name = re.fullmatch(r"Dr (\w+ (\w+)) wrote it\.", texts[10])
    assert texts[11] == f"We thank {name[1]}. {name[2]} smiled." and texts[12] == "On the lee side."
    assert got.count((13, plain)) == 2 and texts[14] is None
    assert surrogates._luhn(texts[5][6:-1]) == 0 and surrogates._remainder(texts[6][6:-1].lower()) == 1
    with pytest.raises(ValueError, match="secret key"):
        surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "")


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
            (4, "a/b/c/d/y.py", None), (5, "z.py", "code"), (6, "a/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), (7, None, "code")]
    files = spark.createDataFrame(rows, "doc_id int, path string, text string")
    got = {r.doc_id: (r.licence, r.licensed_by) for r in licences.scan_licences(files, licences.notice_templates(spark)).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("MIT", "a"), 3: ("Apache-2.0", "a/b/c/COPYING"), 4: ("Apache-2.0", "a/b/c"),
                   5: (None, None), 6: ("CC-BY-NC-4.0", "a/own.py"), 7: (None, None)}


def test_licences_of_usual_headers(spark):
    texts = ["# SPDX-License-Identifier: MIT", "/* SPDX-License-Identifier: BSD-3-Clause */", "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
             "/* Released under the MIT License. */ function add(first, second) { return first + second; } export default add;",
             "The report was released under the licence of its author and then printed in many other towns."]
    rows = [(i, f"{i}.js", text) for i, text in enumerate(texts)] + [(9, "g/COPYING", "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + "Other words. " * 50)]
    files = spark.createDataFrame(rows, "doc_id int, path string, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(files, licences.notice_templates(spark)).collect()}
    assert got == {0: "MIT", 1: "BSD-3-Clause", 2: "(MIT OR Apache-2.0)", 3: "MIT", 4: None, 9: "GPL-3.0"}


def test_hosts_are_judged_by_more_than_chance(spark):
    """Made-up hosts as (documents, failed ones)."""
    sizes = {"large": (40, 30), "unlucky": (3, 2), **{f"usual{i}": (10, 1) for i in range(8)}, "fair": (20, 5)}
    rows = [(host, i < failed) for host, (n, failed) in sizes.items() for i in range(n)] + [(None, True)]
    got = {r.source: (r.failure_rate, r.host_failed) for r in host_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    rates = np.array([failed / n for n, failed in sizes.values()])
    mean, chance = rates.mean(), np.mean([1 / n for n, _ in sizes.values()])
    alike = (rates.var() / (mean * (1 - mean)) - chance) / (1 - chance)
    weight = 1 / alike - 1
    want = {host: (failed + mean * weight) / (n + weight) for host, (n, failed) in sizes.items()}
    assert got == {host: (pytest.approx(rate), rate > 0.5) for host, rate in want.items()}
    assert got["large"][1] and not got["unlucky"][1]
    alone = host_rules.host_verdicts(spark.createDataFrame([("a", True), ("b", False), ("c", False)], "source string, base_failed boolean"))
    assert [r.failure_rate for r in alone.collect()] == [pytest.approx(1 / 3)] * 3


HEADERS = {
    "BSD-3-Clause": "Copyright (c) 2020, The Authors\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without "
                    "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must "
                    "retain the above copyright notice, this list of conditions and the following disclaimer.",
    "MIT": "MIT License\n\nCopyright (c) 2020 The Authors. All rights reserved.\n\nPermission is hereby granted, free of charge, to any person obtaining a "
           "copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including the rights to use",
    "ISC": "Copyright (c) 2020 The Authors. All rights reserved.\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Copyright 2020 The Authors. All rights reserved.\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                  "except in compliance with the License. You may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
               "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
               "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "proprietary": "Copyright 2020 The Authors.\nAll rights reserved.",
}


def test_licences_of_wrapped_notices(spark):
    """Usual headers at several line widths, as plain text and as comments, before made-up code."""
    rows, want = [], {}
    for licence, text in HEADERS.items():
        for width, mark in [(40, " * "), (72, "# "), (400, "")]:
            lines = [mark + line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""]]
            rows.append((len(rows), f"{len(rows)}/{'x.c' if mark else 'LICENSE'}", "\n".join(lines) + "\n\nint main() { return 0; }"))
            want[len(want)] = licence
    header = "// Copyright 2020 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    rows.append((99, "y.go", header))
    files = spark.createDataFrame(rows, "doc_id int, path string, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(files, licences.notice_templates(spark)).collect()}
    assert got == want | {99: "BSD-3-Clause"}


def test_disguised_words_are_restored_and_scored(spark):
    plain = "the weather is mild and the garden grows every day in spring"
    rows = [(i, f"{plain} {'you idiot' if i % 4 == 0 else 'my friend'}") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train(_docs(spark, rows), labels)
    assert [toxicity.restore(w, model.letters) for w in ("1d10t", "idioooot", "i d i o t", "fr1end")] == ["idiot"] * 3 + ["friend"]
    # Letters of other scripts stay, and look-alikes turn into letters of the same script.
    others = {"дур@к": "дурак", "дуууурак": "дурак", "łaj4k": "łajak", "πολύ5": "πολύς"}
    assert {w: toxicity.restore(w, model.letters) for w in others} == others
    probe = [(1, "what an 1d10t"), (2, "i.d.i.o.t"), (3, plain), (4, None), (5, "")]
    got = {r.doc_id: r.score for r in toxicity.score(_docs(spark, probe), model).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and max(got[3], got[4], got[5]) < 0.5


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = jobs.toxicity_scores(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").filter("held_out")
    right = scored.filter("predicted = toxic").count() / scored.count()
    assert right > 0.93


def test_empty_tables(spark):
    docs, bench = _docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (
        word_bpe.encode_and_decode(docs, jobs.tokenizer_file()), simhash_pivots.near_duplicate_groups(docs),
        phrase_index.find_passages(docs, bench), host_rules.judge_documents(docs), template_lines.drop_recurring_lines(docs),
        surrogates.replace_personal_data(docs, "key"), toxicity.score(docs, toxicity.train(docs, labels)),
        licences.scan_licences(docs.withColumn("path", F.lit("a")), licences.notice_templates(spark)),
    ):
        assert out.count() == 0
