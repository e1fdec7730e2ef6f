"""Language, quality, repetition, near-duplicates and leaks against plain versions."""

import random
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import language_id, line_runs, rule_cascade, simhash_index, template_leaks
from ledgerline.llm.components import connected_components

# Syllables from which the tests make up words of two invented languages.
SYLLABLES = {"xa": ["ka", "to", "mi", "ra"], "yo": ["sch", "ein", "und", "ber"]}


def sentence(rng, language="xa", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark, odd_documents):
    rng = random.Random(1)
    rows = [(i, sentence(rng, language), language) for i in range(200) for language in SYLLABLES]
    model = language_id.train(spark.createDataFrame(rows, "id int, text string, lang string"))
    new = [(i, sentence(rng, language, 5), language) for i in range(50) for language in SYLLABLES]
    found = language_id.identify(spark.createDataFrame(new, "id int, text string, lang string"), model, carry=["id", "lang"]).collect()
    assert all(r.language == r.lang and r.accepted and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language_id.identify(odd_documents, model).collect()}
    assert all(odd[i].language == "und" and not odd[i].accepted and odd[i].score == 0 for i in range(4))
    unlike = spark.createDataFrame([(1, "漢字 かな " * 50)], "doc_id long, text string")
    assert not language_id.identify(unlike, model).first().accepted


def test_languages_without_labels_or_letters(spark, odd_documents):
    nothing = language_id.train(odd_documents.select("text", F.lit(None).cast("string").alias("lang")))
    found = language_id.identify(odd_documents, nothing).collect()
    assert len(found) == odd_documents.count() and {(r.language, r.score, r.accepted) for r in found} == {("und", 0, False)}
    rng = random.Random(8)
    model = language_id.train(spark.createDataFrame([(sentence(rng, language), language) for _ in range(40) for language in SYLLABLES], "text string, lang string"))
    one = spark.createDataFrame([(1, "k")], "doc_id long, text string")
    assert language_id.identify(one, model).first().language == "xa"
    marks = spark.createDataFrame([(1, "\u0301\u0302 \u0303"), (2, "12 \u0301, 3")], "doc_id long, text string")
    assert {(r.language, r.score) for r in language_id.identify(marks, model).collect()} == {("und", 0)}
    assert language_id.identify(odd_documents.where("false"), model).count() == 0


def test_the_whole_pipeline(spark, tmp_path):
    """Clean documents stay; copies, near copies, benchmark items, texts without letters and repeated passages go."""
    rng = random.Random(9)
    clean = {i: sentence(rng, ["xa", "yo"][i % 2], 120) for i in range(60)}
    item, passage = sentence(rng, words=30), sentence(rng, words=70)
    rows = [(i, t, ["xa", "yo"][i % 2], "s", len(t)) for i, t in clean.items()]
    rows += [(100, clean[0], "xa", "s", 1), (101, "12 34 !", None, None, None), (102, None, None, None, None), (103, f"{sentence(rng)} {item} {sentence(rng)}", "xa", "s", 1)]
    rows += [(104 + i, f"{sentence(rng, words=90)}\n{passage}", "xa", "s", 1) for i in range(2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, documents in (("some", rows), ("none", [])):
        spark.createDataFrame(documents, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path / "some")).collect()}
    assert clean.items() <= found.items() and set(found) == {*clean, 104, 105}
    assert passage in found[104] and passage not in found[105]
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_a_language_is_learned_whatever_repeats(spark):
    rng = random.Random(6)
    rows = [(sentence(rng, language), language) for _ in range(60) for language in SYLLABLES] + [("sch", "yo")] * 20_000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=100)
    new = [(i, sentence(rng, "yo", 20)) for i in range(30)]
    found = language_id.identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert all(r.language == "yo" and r.accepted for r in found)


def plain_measures(text):
    words = (text or "").encode().split()
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_version(spark, odd_documents):
    rng = random.Random(2)
    made = spark.createDataFrame([(i, "\n".join(rng.choices(["a b c", "d & e", " ", "a b c d e f g"], k=rng.randint(1, 12)))) for i in range(60)], "doc_id long, text string")
    rows = odd_documents.select("doc_id", "text").union(made)
    found = Counter(tuple(r[m] for m in ("doc_id", *rule_cascade.MEASURES)) for r in rule_cascade.judge(rows).collect())
    assert found == Counter((r.doc_id, *plain_measures(r.text)) for r in rows.collect())


def test_the_order_of_rules_does_not_change_the_verdict(spark):
    texts = ["good words of this text are here for you and me", "a # b # c # d # e # f # g # h", "ALL OF THESE WORDS ARE WRITTEN IN CAPITALS AS YOU SEE", "few"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    forward = rule_cascade.judge(rows).orderBy("doc_id").collect()
    backward = rule_cascade.judge(rows, rules=dict(reversed(rule_cascade.RULES.items()))).orderBy("doc_id").collect()
    assert [r.kept for r in forward] == [r.kept for r in backward] == [True, False, False, False]


def plain_removal(documents, min_words):
    """Every run of lines that an earlier place has as well, by comparing all pairs of places."""
    lines = {d: t.split("\n") for d, t in documents}
    places = sorted((d, i) for d in lines for i in range(len(lines[d])))
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            k = 0
            while i + k < len(lines[d]) and j + k < len(lines[e]) and lines[d][i + k] == lines[e][j + k]:
                k += 1
            if sum(x.count(" ") + 1 for x in lines[d][i : i + k]) >= min_words:
                gone |= {(d, i + x) for x in range(k)}
    return {d: "\n".join(x for i, x in enumerate(lines[d]) if (d, i) not in gone) for d in lines}


def test_repeated_runs_match_comparison_of_all_places(spark):
    rng = random.Random(3)
    stock = ["a", "b c", "d e f", "", "g h i j", "k l m n o p"]
    documents = [(d, "\n".join(rng.choice(stock) if rng.random() < 0.8 else f"own {rng.random()}" for _ in range(rng.randint(1, 14)))) for d in range(25)]
    documents += [(100, documents[0][1]), (101, documents[0][1])]
    for min_words in (1, 5, 12):
        found = line_runs.remove_repeated_runs(spark.createDataFrame(documents, "doc_id long, text string"), min_words=min_words)
        assert {r.doc_id: r.text for r in found.collect()} == plain_removal(documents, min_words)


def test_repeated_runs_of_odd_rows(odd_documents):
    found = line_runs.remove_repeated_runs(odd_documents, min_words=3)
    assert found.columns == [*odd_documents.columns, "lines_removed"]
    text = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == odd_documents.count()
    assert text[0] is None and text[12] == "same text here" and text[13] == ""
    assert line_runs.remove_repeated_runs(odd_documents.where("false")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    least = dict(prints)
    least = {k: k for k in least}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def test_near_duplicates_match_comparison_of_all_pairs(spark, odd_documents):
    rng = random.Random(4)
    texts = [sentence(rng, words=200) for _ in range(12)]
    for text in list(texts):
        words = text.split()
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [r.text for r in odd_documents.where("doc_id is not null").collect()]
    rows = dict(enumerate(texts))
    found = simhash_index.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    prints = {k: plain_fingerprint(t) for k, t in rows.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 2)


def test_one_document_of_each_group_stays(spark, tmp_path):
    rng = random.Random(7)
    a, b, c, item = (sentence(rng) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, item), (None, item + " more")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    found = corpus_pipeline.without_near_duplicates(spark, docs, "").where(~F.col("text").startswith(item)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, a), (None, b), (3, c)], key=str)
    clean = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, clean)) == Counter(rows[:7])


def test_index_links_dense_groups_of_fingerprints(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:40]:
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(12)}
    by_key = dict(enumerate(sorted(prints)))
    signed = [(p - 2**64 if p >> 63 else p,) for p in by_key.values()]
    edges = simhash_index.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    found = defaultdict(set)
    for r in connected_components(edges).collect():
        found[r.component].add(r.node % 2**64)
    want = defaultdict(set)
    for key, least in plain_components(by_key, 2).items():
        want[least].add(by_key[key])
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_leaks_with_exchanged_values(spark, odd_documents):
    question = "A train leaves the station at 9 and travels 60 km to reach Paris before 11 while Anna waits 9 minutes there"
    other = "Every farmer in the village keeps 12 sheep and sells wool for 30 dollars at the market near Lyon each spring"
    documents = [
        (1, "Before it. " + question + " And after."), (2, question.replace("60", "75").replace("Paris", "Rome").replace("9", "8")),
        (3, question.replace("at 9", "at 7").replace("Paris", "Rome")), (4, "Nothing of the kind is in this text at all, not even 60 km to reach"), (5, other.upper()), (6, other.replace("12", "14")),
    ]
    benchmark = spark.createDataFrame([(1, question), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    found = template_leaks.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id != 3} == {(1, 1), (2, 1), (5, 2), (6, 2)}
    assert template_leaks.find_leaks(odd_documents, benchmark).count() == 0
    assert template_leaks.find_leaks(odd_documents, benchmark.where("false")).count() == 0


def test_leaks_beside_other_versions_of_the_item(spark):
    question = "A train leaves the station at 9 and travels 60 km to reach Paris before 11 while Anna waits 14 minutes there."
    versions = [question]
    for i in range(3):  # made-up worksheet: the same question with other values
        versions.append(question.replace("9", f"{i}1").replace("60", f"7{i}").replace("Paris", ["Rome", "Oslo", "Bonn"][i]).replace("14", f"3{i}").replace("Anna", ["Tom", "Eve", "Ida"][i]))
    words = question.split()
    cut = " ".join([*words[:11], *["other"] * 30, *words[6:]])
    documents = spark.createDataFrame([(1, " ".join(versions)), (2, " ".join(versions[::-1])), (3, cut), (4, " ".join(versions[1:])), (None, question), (None, versions[1])], "doc_id long, text string")
    found = template_leaks.find_leaks(documents, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.share, r.consistency) for r in found) == [(i, 1.0, 1.0) for i in range(5)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(spark.createDataFrame([(100, 101)], "a long, b long")))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
