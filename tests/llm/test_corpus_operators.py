"""The corpus operators on small made-up texts, against plain Python, with odd rows:
nulls, empty texts, repeated rows, rows that share an id, clashing column names."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesight.llm import (decontamination, jaccard_join, line_dedup, mixing, quality_classifier, quality_rules,
                           site_style_tree, suffix_dedup, token_codec, warc_derivatives)
from salesight.llm.components import connected_components
from salesight.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row long, key string"
DRAW = np.random.default_rng(5)
WORDS = ["".join(DRAW.choice(list("abcdeé"), DRAW.integers(2, 7))) for _ in range(300)]


def prose(n, seed):
    draw = np.random.default_rng(seed)
    words = [str(w) for w in draw.choice(WORDS, n)]
    return " ".join(w + ("\n" if i % 11 == 10 else "") for i, w in enumerate(words))


def near_copy(text, *places):
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


BASE, OTHER = prose(200, 1), prose(150, 2)
TEXTS = [(4, BASE), (2, near_copy(BASE, 3)), (3, near_copy(BASE, 90)), (9, OTHER), (9, OTHER), (11, OTHER + " x"),
         (5, None), (6, ""), (7, " \n\t\n"), (8, "two words"), (10, "Two  WORDS"), (None, prose(80, 3)), (None, None),
         (12, "na " * 200), (13, BASE[:700] + prose(60, 4)), (14, "A shared line of text\nown\n a SHARED line of text "),
         (15, "a shared line of text"), (16, "é" * 150 + "\n" + "é" * 150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 9 else f"s{(i or 0) % 3}", 1, 2, 3, "k") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_lines_stay_in_the_smallest_document(docs, nothing):
    holders = {}
    for i, text in TEXTS:
        for line in folded(text).split("\n"):
            holders.setdefault(line.strip(" \t\n\x0b\x0c\r"), set()).add(i)
    expected = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := folded(x).strip(" \t\n\x0b\x0c\r")) < 10 or len(holders[k]) < 2
                or i == min(h for h in holders[k] if h is not None)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs)
    assert rows_of(found, "doc_id", "text", "n_lines", "n_dropped") == sorted(expected, key=repr)
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_targets_reshare_what_small_sources_cannot_take():
    found = mixing.fill_targets({"a": 10, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 600, 2)
    assert found == {"a": 20, "b": 200, "c": 380}
    assert mixing.fill_targets({}, {}, 0, 2) == {}


def test_mix_takes_whole_documents_near_their_target(spark, nothing):
    docs = spark.createDataFrame([(i, prose(20 + i % 50, i), "en", None if i % 5 == 0 else f"s{i % 5 // 3}", 1, 2, 3, "k")
                                  for i in range(600)], SCHEMA)
    weights = mixing.cyclic_weights((5, 2, 1))
    plan = mixing.mix_plan(docs, weights).toPandas()
    assert len(plan) == 600 and plan["copies"].between(0, 2).all()
    for _, part in plan.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 40
    again = mixing.mix_plan(docs.repartition(7), weights).toPandas()
    assert sorted(zip(plan.doc_id, plan.copies)) == sorted(zip(again.doc_id, again.copies))
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()
    assert mixing.mixed_documents(nothing, weights).count() == 0


def groups_by_all_pairs(texts, n, percent):
    def grams(text):
        words = [w for w in re.split("[ \t-\r]+", folded(text)) if w]
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [grams(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sorted([(i, len(sets[k]), min((texts[j][0] for j in range(len(texts)) if group[j] == group[k]
                                          and texts[j][0] is not None), default=None)) for k, (i, _) in enumerate(texts)], key=repr)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, nothing, n, percent):
    found = jaccard_join.similar_groups(docs, n, percent)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == groups_by_all_pairs(TEXTS, n, percent)
    assert jaccard_join.similar_groups(nothing, n, percent).count() == 0


@pytest.mark.parametrize("chunk_grams", [300, 400_000])
def test_similar_groups_with_passages_in_most_documents(spark, monkeypatch, chunk_grams):
    monkeypatch.setattr(jaccard_join, "CHUNK_GRAMS", chunk_grams)
    texts = [(i, near_copy(BASE if i % 3 else OTHER, *range(i % 5, 140, 90 - i)) + " " + prose(i % 7, i)) for i in range(60)]
    expected = groups_by_all_pairs(texts, 4, 85)
    assert 2 < len({row[2] for row in expected}) < 60
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string").coalesce(2), 4, 85)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == expected


def test_one_row_of_each_group_stays(spark):
    rows = [(4, BASE), (4, BASE), (2, near_copy(BASE, 3)), (2, near_copy(BASE, 3)), (None, near_copy(BASE, 90)),
            (None, OTHER), (None, OTHER), (None, near_copy(OTHER, 9)), (None, prose(80, 3)), (5, prose(90, 6)), (5, prose(90, 7)),
            (6, ""), (6, ""), (None, None)]
    given = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clashing = given.selectExpr("*", "1 as kept_id", "'x' as kept_version", "2 as copies", "3 as version")
    kept = jaccard_join.one_per_group(clashing)
    assert kept.columns == clashing.columns
    found = rows_of(kept, "doc_id", "text")
    others = [row for row in found if row[1] in (OTHER, near_copy(OTHER, 9))]
    assert len(others) == 1 and others[0][0] is None
    assert [row for row in found if row not in others] == sorted(
        [rows[2], *rows[8:]], key=repr)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_leaks_match_every_window(spark, docs, nothing):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(t))
    items = [("b", " ".join(BASE.split()[20:45])), ("a", "TWO words!"), ("c", None), ("d", "--"), ("e", "na " * 12),
             (None, " ".join(OTHER.split()[:10]))]
    expected = []
    for i, text in TEXTS:
        own, hit, ids = words(text), set(), set()
        for item, other in items:
            w = words(other)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids |= {item} - {None}
        expected.append((i, len(own), len(hit), sorted(ids)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "items") == sorted(expected, key=repr)
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == len(TEXTS)
    assert decontamination.clean_documents(nothing, benchmark).count() == 0


def test_clean_rows_stay_beside_leaking_rows_with_their_id(spark):
    leak = " ".join(BASE.split()[20:45])
    rows = [(None, BASE, 0), (None, OTHER, 1), (None, None, 2), (7, BASE, 3), (7, OTHER, 4), (8, OTHER, 5)]
    given = spark.createDataFrame(rows, "doc_id long, text string, place int").withColumn("leaked", F.lit(1))
    kept = decontamination.clean_documents(given,
                                           spark.createDataFrame([("a", leak)], "item_id string, text string"))
    assert sorted(r.place for r in kept.collect()) == [1, 2, 4, 5]


def test_suffix_array_and_common_prefixes():
    for size in range(60):
        text = DRAW.integers(97, 97 + 1 + size % 4, size).astype(np.uint8)
        data, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
        shared = common_prefixes(text, order, 9)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:a + 9], data[b:b + 9]]))


def test_repeated_strings_match_every_start(docs, nothing):
    first = {}
    data = [((i if i is not None else 2 ** 63), (t or "").encode()) for i, t in TEXTS]
    for i, text in data:
        for at in range(len(text) - 99):
            first[text[at:at + 100]] = min(first.get(text[at:at + 100], (i, at)), (i, at))
    expected = []
    for (i, text), (doc_id, _) in zip(data, TEXTS):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if first[text[at:at + 100]] < (i, at):
                gone[at:at + 100] = b"\1" * 100
        expected.append((doc_id, bytearray(c for c, g in zip(text, gone) if not g), len(text), sum(gone),
                         len(re.findall(b"\1+", gone))))
    found = suffix_dedup.drop_repeated_strings(docs)
    assert rows_of(found, "doc_id", "kept", "n_bytes", "n_removed", "n_spans") == sorted(
        ((a, bytes(b), c, d, e) if isinstance(found.first().kept, bytes) else (a, b, c, d, e)
         for a, b, c, d, e in expected), key=repr)
    assert suffix_dedup.drop_repeated_strings(nothing).count() == 0


def test_strings_around_a_common_passage_fill_no_suffix_array(spark, monkeypatch):
    passage = prose(60, 1)
    texts = [(i, prose(30, 100 + i % 50) + passage + prose(30, 200 + i)) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    expected = rows_of(suffix_dedup.drop_repeated_strings(docs), "doc_id", "kept", "n_removed", "n_spans")
    search = suffix_dedup.repeated_in_shard

    def bounded(pieces, *rest):
        assert sum(map(len, pieces)) <= 4000
        return search(pieces, *rest)

    monkeypatch.setattr(suffix_dedup, "SHARD", 1000)
    monkeypatch.setattr(suffix_dedup, "repeated_in_shard", bounded)
    assert rows_of(suffix_dedup.drop_repeated_strings(docs), "doc_id", "kept", "n_removed", "n_spans") == expected


def test_packed_ids_round_trip():
    for top in (1, 2, 300, 40_000, 2 ** 32):
        for size in (0, 1, 59, 700):
            ids = (DRAW.integers(0, top, size) * DRAW.integers(0, 2, size)).astype(np.uint32)
            words, escapes, width = token_codec.pack(ids)
            assert (token_codec.unpack(words, size, escapes, width) == ids).all()


def test_words_with_combining_marks_are_encoded_whole():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_codec.Encoder(file)
    assert encoder.folds
    for text in ("cafe\u0301", "Cafe\u0301!", "u\u0308ber man\u0303ana", "word\u200d", "“Word”", "x^`_~[y]"):
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_table_holds_documents_in_order(spark, docs, nothing, workdir):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    token_codec.write_tokens(docs, f"{workdir}/tokens", file, end_id=2)
    found = token_codec.read_tokens(spark, f"{workdir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
    assert sorted(zlib.crc32(r.ids) for r in found) == sorted(zlib.crc32(ids(t)) for _, t in TEXTS)
    token_codec.write_tokens(nothing, f"{workdir}/none", file, end_id=2)
    assert token_codec.read_tokens(spark, f"{workdir}/none").count() == 0


def labelled(spark):
    """Good prose and made-up junk in equal parts, with labels."""
    rows = [(i, prose(80, i) if i % 2 else re.sub(r"(\w+)", r"\1###", prose(80, i)), "en", "s", 1, 2, 3, "k") for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(240)] + [(None, 1, 0), (5000, None, 0)],
                                   "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_quality_rules_keep_prose_and_refuse_symbol_noise(spark, docs, nothing):
    train, labels = labelled(spark)
    verdicts = quality_rules.judge_documents(train, labels).collect()
    assert {(r.doc_id % 2, r.kept) for r in verdicts} == {(0, False), (1, True)}
    assert quality_rules.accepted_documents(train, labels).columns == train.columns
    odd = quality_rules.judge_documents(docs, labels.limit(0)).toPandas()
    assert len(odd) == len(TEXTS) and not odd.loc[odd.n_words < 50, "kept"].any()
    assert quality_rules.judge_documents(nothing, labels).count() == 0


def test_rule_limits_heed_labelled_rows_outside_the_sample(spark):
    train, labels = labelled(spark)
    # Made-up good texts with fewer symbols than the junk.
    marked = [(i, re.sub(r"(\w+)", r"\1##", prose(80, i)), "en", "s", 1, 2, 3, "k") for i in range(1000, 1006)]
    train = train.union(spark.createDataFrame(marked, SCHEMA))
    labels = labels.union(spark.createDataFrame([(row[0], 1, 0) for row in marked], labels.schema))
    verdicts = quality_rules.judge_documents(train, labels, sample_size=20).collect()
    assert all(r.kept == (r.doc_id % 2 == 1 or r.doc_id >= 1000) for r in verdicts)


def test_rule_limits_go_by_precision():
    limit = lambda *rows: quality_rules.refusal_limit(*map(np.array, zip(*rows)), spare=9)
    # Score, good rows and bad rows: a rare kind of junk, also beside one mislabelled row.
    assert limit((0.4, 9000, 900), (0.5, 100, 10), (0.7, 0, 40)) == pytest.approx(0.6)
    assert limit((0.7, 0, 40), (0.4, 9000, 900), (0.5, 100, 10), (0.8, 1, 0)) == pytest.approx(0.6)
    # A few bad rows ahead may be chance; many good ones among them are no junk.
    assert limit((0.4, 500, 400), (0.7, 0, 3)) == np.inf
    assert limit((0.4, 9000, 900), (0.7, 20, 40)) == np.inf


def test_rule_counts():
    text = "a b c\na b c\n\n x# \n x# \na b d"
    counts, _ = quality_rules.rule_statistics(text, quality_rules.WordCodes())
    assert counts == [11, 13, 2, 2, 6]


def test_classifier_ranks_held_out_documents(spark, docs, nothing):
    train, labels = labelled(spark)
    scored = quality_classifier.score_documents(train, labels).toPandas()
    held = scored[scored.held_out]
    assert len(held) > 20 and ((held.score >= 0.7) == (held.doc_id % 2 == 1)).mean() > 0.95
    odd = quality_classifier.score_documents(docs, labels.limit(0)).toPandas()
    assert len(odd) == len(TEXTS) and odd.score.between(0, 1).all()
    assert quality_classifier.score_documents(nothing, labels).count() == 0


def test_main_text_leaves_out_site_parts(spark):
    notice = "<div class=box>We sell &amp; ship worldwide</div>"
    page = lambda i: (i, f"https://Shop.example/{i}", f"<body>{notice}<nav>menu {i}</nav><div class='text'><h2>Title</h2>"
                      f"<p>Own <b>wo</b>rds\n {i} &lt;3<p>more<script>x='</p>'</script></div><div id=comments>nice {i}</div>")
    pages = spark.createDataFrame([page(i) for i in range(8)] + [
        (20, None, None), (21, "", "plain text"), (22, "http://a.example", "<header>top</header><article><header>T</header>"
         "<p>One</p><p>two<br>three</p><aside>ad</aside></article><div>rest</div>")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_style_tree.extract_main_text(pages.withColumn("host", F.lit(1))).collect()}
    assert found == {i: f"Title Own words {i} <3 more" for i in range(8)} | {20: "", 21: "plain text", 22: "T One two three"}


def test_derived_records_lead_back_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><a href='/x'>Caf\xe9</a>"
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:a>", "WARC-Payload-Digest": "sha1:ABC", "WARC-Date": "d"}
    records = spark.createDataFrame([(headers, bytearray(block), 1), ({"WARC-Type": "request"}, None, 1), (None, None, 1),
                                     ({"WARC-Type": "response"}, None, 1)],
                                    "headers map<string,string>, block binary, record_id int")
    found = warc_derivatives.derive_records(records).collect()
    assert len(found) == 4
    pair = {r.warc_type: r for r in found if r.refers_to == "<urn:a>"}
    assert bytes(pair["conversion"].block).decode() == "Café"
    assert "outlink: /x\r\n" in bytes(pair["metadata"].block).decode()
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        assert pair[kind].headers["WARC-Concurrent-To"] == pair[other].record_id
        assert pair[kind].headers["WARC-Source-Payload-Digest"] == "sha1:ABC"
        assert pair[kind].headers["WARC-Block-Digest"] == warc_derivatives.digest(bytes(pair[kind].block))


def test_pipeline_keeps_columns_until_the_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns == (documents.columns if name != "tokens" else ["doc_id", "start", "n_tokens", "ids_crc32"])
    assert 0 < corpus_pipeline.run(spark, folder).count() < 2 * documents.count()


def test_whole_texts_are_not_turned_into_frames(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id int, text string")
    jaccard_join._repeated_grams(docs, 5, 80).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "MapInPandas" not in plan
