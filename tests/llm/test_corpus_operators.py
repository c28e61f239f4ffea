"""Each corpus operator against a plain version, on small made-up rows with odd cases."""

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import (
    exact_copies,
    jaccard_join,
    licences,
    mixing,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    url_rules,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, size string, row string"
WORD = r"[^\x20\x09-\x0D]+"


def invented(n=60, seed=1):
    """Texts put together from invented syllables, with copies, near copies and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["ta", "ri", "mo", "Né", "ku", "sol"]) for _ in range(draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.choice([3, 40, 120, 300]))) for _ in range(n)]
    texts += [t.replace(" ", "\n", 3) for t in texts[:8]]
    for text in texts[5:25]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "one", texts[3] + " " + texts[4], "na " * 5000, "x" * 30000, "x" * 30000]
    return [(i, t, draw.choice(["b", "a", None]), "other", "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_mix_reaches_targets_with_whole_epochs_first(docs, rows):
    found = by_id(mixing.mix_sources(docs))
    total = sum(len(re.findall(WORD, t or "")) for _, t, *_ in rows)
    sources = collections.defaultdict(list)
    for r in found.values():
        sources[r["source"]].append(r)
        assert r["taken"] <= 2 * r["size"]
    assert sum(own[0]["target"] for own in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["target"] <= 2 * own[0]["source_size"] == 2 * sum(r["size"] for r in own)
        if own[0]["target"] >= own[0]["source_size"]:
            assert all(r["taken"] >= r["size"] for r in own)


def test_mixed_documents_repeat_rows_and_keep_columns(docs):
    mix = mixing.mix_sources(docs)
    taken = mixing.mixed_documents(docs, mix)
    assert taken.columns == docs.columns
    assert taken.count() == mix.agg(F.sum("times")).first()[0]


def test_equal_texts_are_grouped_and_the_longest_stays(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = by_id(exact_copies.exact_groups(docs))
    for text, members in groups.items():
        for _, i in members:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(members)[1], len(members), i == min(members)[1])
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.drop_exact_copies(docs).count() == len(groups)


def test_repeated_and_null_ids_still_leave_one_copy(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "", "")] * 3 + [(None, "ab", "s", "", "")] * 2, SCHEMA)
    assert [r["doc_id"] for r in exact_copies.drop_exact_copies(docs).collect()] == [1]
    assert jaccard_join.drop_near_copies(docs).count() == 2


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    numbered = docs.drop("row").withColumn("row", F.monotonically_increasing_id())
    found = by_id(jaccard_join.similar_documents(numbered))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i]) for i in sets
    }


def test_shingles_with_close_hashes_are_told_apart(spark):
    # The hashes of these two runs of five numbers begin with the same 40 bits.
    one, other = (" ".join(map(str, range(first, first + 5))) for first in (1649211, 3212458))
    texts = [one, other, f"{one} {other}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.col("doc_id"))
    found = by_id(jaccard_join.similar_documents(rows))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(3)] == [(1, 0), (1, 1), (6, 2)]


def test_passages_of_earlier_documents_go(docs, rows):
    seen, found = set(), by_id(repeated_passages.remove_repeated_passages(docs))
    for i, text, *_ in rows:
        data = (text or "").encode()
        passages = [data[p : p + 50] for p in range(len(data) - 49)]
        covered = bytearray(len(data))
        for p, passage in enumerate(passages):
            if passage in seen:
                covered[p : p + 50] = b"\1" * 50
        seen.update(passages)
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        runs = len(re.findall(b"\1+", bytes(covered)))
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(data), sum(covered), runs, kept)


def test_nearest_vectors_match_brute_force(spark):
    table = np.random.default_rng(2).normal(size=(250, 6)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    rows += [(250, None), (251, [None, 1.0]), (252, [float("nan")] * 6), (253, [1.0, 2.0]), (254, rows[7][1])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.zeros(6, int) for i, v in rows if v and all(x is not None and x == x for x in v)}
    for i in whole:
        values = np.floor(np.array(rows[i][1], dtype=np.float32).astype(float) * 1024).astype(int)
        whole[i][: len(values)] = values
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected


def test_url_rules(spark):
    rules = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "example.net", "/en/")]
    urls = {
        "http://a.NET/x?y": ("a.net", "/x", "net/", "block"),
        "https://m.example.net/en/1#top": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_url_rules_match_trying_every_rule(spark):
    draw = random.Random(5)
    labels, paths = ["a", "b", "co", ""], ["/", "/x", "/x/y", "/xy", ""]
    names = {".".join(draw.choices(labels, k=draw.randint(1, 4))) for _ in range(60)}
    rules = [url_rules.Rule(draw.choice(["allow", "block"]), name, draw.choice(["/", "/x"])) for name in sorted(names)]
    hosts = [".".join(draw.choices(labels, k=draw.randint(1, 7))) for _ in range(400)] + ["a.b" * 300_000, "." * 100_000 + "co"]
    pages = [(i, host, draw.choice(paths)) for i, host in enumerate(hosts)]
    table = spark.createDataFrame([(i, f"https://{host}{path}?q") for i, host, path in pages], "page_id long, url string")
    for used in (rules, []):
        found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(table, used, "block").collect()}
        for i, host, path in pages:
            fits = [r for r in used if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
            best = max(fits, key=lambda r: len(r.host + r.path), default=None)
            assert found[i] == ((best.host + best.path, best.verdict) if best else (None, "block"))
    assert url_rules.judge_urls(table.limit(0), rules).collect() == []


def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = open(path, "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_documents(docs, model)
    found, back = by_id(encoded), by_id(pieces.decode_documents(encoded.drop("restored"), model))
    for i, text, *_ in rows:
        assert found[i]["pieces"] == (library.encode(text) if text else [])
        assert found[i]["restored"] and back[i]["text"] == (text or "")
    odd = ["  two  spaces ", "日本語 and 🎉\ttab", "aaaaaaaaaaaaaaaa", "The quick, brown fox's 12345 jumps!\r\n", "<s> <0x0A>"]
    assert [ids.tolist() for ids in pieces.Pieces(model).encode(odd)] == library.encode(odd)


def test_grades_separate_held_out_texts(spark):
    good, bad = invented(120, 5)[:120], invented(120, 6)[:120]
    texts = [(i, t, "s", "", "") for i, (_, t, *_) in enumerate(good)]
    texts += [(200 + i, (t or "").replace(" ", "%%% "), "s", "", "") for i, (_, t, *_) in enumerate(bad)]
    docs = spark.createDataFrame([*texts, (999, None, "s", "", "")], SCHEMA)
    ratings = docs.where("doc_id % 2 = 0").select("doc_id", F.when(F.col("doc_id") < 200, 2).otherwise(0).alias("grade"))
    found = quality.grade_documents(docs, quality.train_quality(docs, ratings)).where("doc_id % 2 = 1").collect()
    right = [r["accepted"] == (r["doc_id"] < 200) for r in found]
    assert sum(right) / len(right) > 0.9
    assert not {r["doc_id"]: r for r in found}[999]["accepted"]


def test_licence_notices_are_told_from_prose(spark):
    texts = ["Tari moku.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "He was under the bridge without terms.", None, ""]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(licences.document_licences(docs, licences.train_licences(["Tari moku sol.", "Moku ta ri mo."])))
    assert [found[i]["licences"] for i in range(5)] == [["MIT"], ["CC-BY-NC"], [], [], []]


def test_licence_notices_are_found_whatever_the_sample_holds(spark):
    texts = ["Released under the MIT License.", "Licensed under CC BY 4.0.", "Released under the BSD License.", "Tari moku."]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    scattered = ["The film was released in May.", "A license to drive.", "Under the bridge at MIT.", "He is licensed by CC 4 0."]
    model = licences.train_licences([*texts[:2] * 20, *scattered, "Tari moku sol."])
    found = by_id(licences.document_licences(docs, model))
    assert [found[i]["licences"] for i in range(4)] == [["MIT"], ["CC-BY"], ["BSD"], []]


def test_wrapped_licence_headers_are_found(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute"
    )
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU{} General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    headers = [(mit, "MIT"), (bsd, "BSD"), (gpl.format(""), "GPL"), (gpl.format(" Affero"), "AGPL")]
    texts, expected = [], []
    for header, licence in headers:
        for mark, width in (("# ", 72), (" * ", 78), ("", 40)):
            lines = textwrap.wrap(header, width)
            texts.append("\n".join(mark + line for line in ["Copyright (c) 2020 Tari Moku", "", *lines, "", "Sol ri mo."]))
            texts.append("\n".join(mark + line for line in ["Tari moku sol ri."] * 30 + lines + ["Ku ta mo ri."] * 30))
            expected += [[licence]] * 2
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(licences.document_licences(docs, licences.train_licences(["Tari moku sol.", "Moku ta ri mo."])))
    assert [found[i]["licences"] for i in range(len(texts))] == expected


def test_notices_of_other_licences_are_unknown(spark):
    texts = [
        "Released under the ISC License.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "Released under the Ruby License.",
        "Licensed under the Sleepycat License, version 1.0.",
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
        "She was released under the bridge.",
    ]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(licences.document_licences(docs, licences.train_licences(["Tari moku sol.", "Moku ta ri mo."])))
    assert [found[i]["licences"] for i in range(7)] == [["unknown"]] * 4 + [["MIT"], ["Apache-2.0"], []]


def test_personal_data_formats_and_context(spark):
    # All entries are made up: reserved example domains and numbers.
    texts = [
        "é mail a.b@mail.example.com, x@y ip 10.0.0.256 and 10.0.0.1",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-0199.",
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here',
        None,
    ]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(personal_data.find_personal_data(docs, personal_data.train_trees(spark)))
    spans = {i: [(s["kind"], (texts[i] or "")[s["start"] : s["end"]]) for s in r["found"]] for i, r in found.items()}
    assert spans[0] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1")]
    assert spans[1][0] == ("card", "4111 1111 1111 1111") and ("phone", "+1 (555) 010-0199") in spans[1]
    assert spans[2] == [("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0")]
    assert spans[3] == []


def test_personal_data_is_told_by_format_and_by_context(spark):
    # All entries are made up: no number, password or token is in use.
    personal = [
        ("SSN ", "123-45-6789"),
        ("reach me on ", "(555) 010-0199"),
        ("or try ", "555-010-0199"),
        ('pwd = "', "q7RmX2vLp9TzK4wBn8Yc"),
        ("Authorization: Bearer ", "Zk3vQ8rT1xWm6Yp0Ls9Bd4Hn7"),
        ("we saw ", "mR4tZ8kQ1vX7pL2wN9sB5yD3"),
        ("call ", "5550100199"),
    ]
    harmless = [
        ("call on ", "2021-03-04"),
        ("token = ", "your_secret_token_goes_here"),
        ("password: ", "--------------------"),
        ("in total ", "12345678"),
        ("commit ", "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"),
    ]
    model = personal_data.train_trees(spark)
    unseen = [(before, value) for before, value, label in personal_data.written_examples(800, seed=99) if label]
    texts = [before + value for before, value in personal + harmless + unseen]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(personal_data.find_personal_data(docs, model))
    values = [[texts[i][s["start"] : s["end"]] for s in found[i]["found"]] for i in range(len(texts))]
    assert values[: len(personal)] == [[value] for _, value in personal]
    assert values[len(personal) : len(personal + harmless)] == [[]] * len(harmless)
    cue = re.compile("token|key|secret|password|pwd|Bearer|call|phone|tel|fax|mobile")
    for told in (True, False):
        own = [bool(v) for (before, _), v in zip(unseen, values[-len(unseen) :], strict=True) if bool(cue.search(before)) == told]
        assert len(own) > 50 and sum(own) >= 0.9 * len(own)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs).count() == 0
    assert exact_copies.exact_groups(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert jaccard_join.drop_near_copies(docs).count() == 0


def test_runs_of_passages_take_four_numbers_each():
    import pyarrow as pa

    words = " ".join(str(n * n) for n in range(2000))
    texts = pa.RecordBatch.from_pydict({"doc": [7], "text": [words]})
    batch = pa.Table.from_batches(repeated_passages.runs([texts])).combine_chunks().to_batches()[0]
    assert batch.nbytes <= 32 * batch.num_rows
    starts, counts = repeated_passages.unpacked(batch)[3:5]
    covered = [p for s, c in zip(starts, counts, strict=True) for p in range(s, s + c)]
    assert covered == list(range(len(words) - repeated_passages.LENGTH + 1))
