"""What each corpus method promises beyond its exact results, on texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import types
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import decontamination, jobs, katz, kneser_ney, licenses, membership, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, shards, suffix_dedup, superminhash, word_model
from loglens.llm.components import connected_components

JOBS = [f for name, f in vars(jobs).items() if name.endswith("_job")]


def letters(rng, n):
    return "".join(rng.choice("etaoinshr    dl") for _ in range(n))


@pytest.fixture
def other_tables(spark, nothing):
    """Empty tables beside the empty documents."""
    for name, schema in (("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string"),
                         ("conversations", "conv_id long, turn long, role string, text string")):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{nothing}/{name}.parquet")
    return nothing


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_documents_give_no_rows(spark, other_tables, job):
    assert job(spark, other_tables).collect() == []


def test_pipeline_of_no_documents(spark, other_tables):
    assert corpus_pipeline.run(spark, other_tables).collect() == []


def test_stages_keep_clashing_columns(spark):
    """Columns named like the ones that the stages use inside come through unchanged."""
    names = ["_limit", "_lang", "_id", "component_id", "id", "size", "_leak", "spans", "_overall", "_n_bytes", "n"]
    clean = "The committee met on a quiet morning and agreed to repair the old bridge before winter came. "
    docs = spark.createDataFrame([(i, clean + f"Item {i} of the list was about {w}. " * 3, "en", 1) for i, w in enumerate(["roads", "schools", "boats"])], "doc_id long, text string, lang string, n_chars int")
    docs = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "How many apples does the farmer sell when each box holds 12 apples")], "item_id long, text string")
    found = quality_classifier.keep_accepted(docs, labels)
    found = near_duplicates.drop_near_duplicates(found)
    leaks = decontamination.find_leaks(found, benchmark)
    masked = personal_data.mask_personal_data(found)
    assert leaks.count() == 0 and masked.columns == docs.columns
    for row in masked.collect():
        assert {row[n] for n in names} == {row["doc_id"]}


def test_fuzzy_notices_and_long_texts():
    folded = b" released under the mit licence and under the bsb license " + b"word " * 200_000 + b"under the mit license "
    found = licenses.notices_in(folded, licenses.NOTICES)
    assert [(f["label"], f["errors"], f["first_word"]) for f in found] == [("mit", 1, 1), ("mit", 0, 200_010)]


def test_seeds_cover_all_edits():
    phrase = "apache license version 2"
    assert "".join(licenses.seeds(phrase, 3)) == phrase and len(licenses.seeds(phrase, 3)) == 4


def test_email_names_are_read_to_the_end_of_the_address_before():
    text = "a@b.c+x@d.e " + "y" * 1_000_000 + " @f.g z@h.i"
    assert [text[a:b] for a, b in personal_data.email_spans(text)] == ["a@b.c", "+x@d.e", "z@h.i"]


def test_repeated_numbers_take_the_kind_they_have_elsewhere(spark):
    """Invented numbers: written once as a phone number, then bare and far away."""
    filler = "Nothing else of note was said about it. " * 20
    rows = [(i, f"Reach us at +1 212 555 {i:04d} today. {filler} As said, 1212555{i:04d} is the number. {filler} Order 20{i:05d} is done.") for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    again = sum(any(s["kind"] == "phone" and not s["by_pattern"] for s in r["spans"]) for r in found)
    assert again >= 190


def test_katz_scores_and_sums(spark):
    """Scores equal a plain computation whose probabilities add up to one for every context."""
    rng = random.Random(3)
    words = ["a", "b", "c", "d", "e", "f"]
    texts = [" ".join(rng.choices(words, [9, 5, 3, 2, 1, 1], k=rng.randrange(0, 9))) for _ in range(60)]
    texts += [f"{w} {rng.randrange(10**6)}" for w in words * 5]
    asked = ["a b c", "f f f unseen a", "unseen", ""]
    rows = [(i, t, i >= len(texts)) for i, t in enumerate(texts + asked)]
    tokens = [[*t.split(), "<end>"] for t in texts]
    single, pairs = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(["<end>", *t], t))
    total, factors = sum(single.values()), katz.discounts([sum(n == r for n in pairs.values()) for r in range(1, katz.RELIABLE + 2)])
    alone = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    seen = {(h, w): float(katz.discounted(np.array([n]), factors)[0]) / single[h] for (h, w), n in pairs.items()}
    weight = {h: (1 - sum(p for (g, _), p in seen.items() if g == h)) / (1 - sum(alone(w) for g, w in seen if g == h)) for h in single}
    chance = lambda h, w: seen.get((h, w), weight.get(h, 1.0) * alone(w))
    for h in single:
        assert sum(chance(h, w) for w in [*single, "never seen"]) == pytest.approx(1)
    scored = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held"))
    for r in scored.collect():
        text = [*rows[r["doc_id"]][1].split(), "<end>"]
        assert r["score"] == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["<end>", *text], text)), rel=1e-5)


def test_kept_columns_named_like_results(spark):
    """No operator fails or mixes up columns when a kept column has the name of a result."""
    text = "The committee met on a quiet morning and agreed to repair the old bridge before winter came. "
    docs = spark.createDataFrame([(i, text * (i + 1), "en") for i in range(3)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, quality int")
    operators = {
        lambda d, keep: licenses.find_license_notices(d, keep=keep): "n_words",
        lambda d, keep: personal_data.find_personal_data(d, keep=keep): "spans",
        lambda d, keep: packing.pack_documents(d, keep=keep): "offset",
        lambda d, keep: quality_rules.apply_quality_rules(d, keep=keep): "kept",
        lambda d, keep: quality_classifier.classify_quality(d, labels, keep=keep): "limit",
        lambda d, keep: repeated_passages.remove_repeated_passages(d, keep=keep): "removed",
        lambda d, keep: suffix_dedup.remove_repeated_bytes(d, keep=keep): "n_bytes",
        lambda d, keep: katz.score_texts(d, F.lit(False), keep=keep): "score",
    }
    for operator, name in operators.items():
        found = operator(docs.withColumn(name, F.col("doc_id") + 7), ("doc_id", name))
        assert len(set(found.columns)) == len(found.columns) and name in found.columns
        rows = found.collect()
        assert {r["doc_id"] for r in rows} == {0, 1, 2} and all(r[f"input_{name}"] == r["doc_id"] + 7 for r in rows)


def test_counts_beyond_32_bits():
    """Two chunks that each hold a word three thousand million times."""
    keys, counts = np.array([5, 9], np.uint64), np.array([3_000_000_000, 1], np.uint32)
    asked = pa.concat_tables([shards.questions(chunk, 1, katz._WORD, keys, counts) for chunk in (0, 1)])
    answered = katz._answer((pa.scalar(0), pa.scalar(katz._WORD)), asked)
    of_words = answered.filter(pc.equal(answered["chunk"], 1))
    info = {"total": 6_000_000_002, "distinct": 2} | dict.fromkeys(katz._STATS, 0)
    for column, value in info.items():
        of_words = of_words.append_column(column, pa.array([value], pa.int64()))
    tokens = types.SimpleNamespace(pair_context=np.zeros(0, np.int64))
    assert katz._Model(tokens, of_words).count.tolist() == [6_000_000_000, 2]


def test_good_turing_factors():
    factors = katz.discounts([100, 40, 20, 12, 8, 6])
    assert all(0 < f < 1 for f in factors) and factors[0] == pytest.approx((2 * 40 / 100 - 6 * 6 / 100) / (1 - 6 * 6 / 100))
    assert all(0 < f < 1 for f in katz.discounts([0, 0, 0, 0, 0, 0]))


def test_kneser_ney_probabilities_add_up(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(letters(rng, 300),) for _ in range(40)], "text string")
    table = kneser_ney.train(kneser_ney.symbol_counts(docs)).log10()
    sums = (10.0 ** table.reshape(-1, kneser_ney.SYMBOLS).astype(float)).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_kneser_ney_training_takes_few_jobs(spark):
    """Each job leaves its plan and compiled code in the driver's memory, so their number matters on small tables too."""
    counts = spark.range(5_000).select(F.col("id").cast("int").alias("code"), (F.col("id") % 7 + 1).alias("n")).localCheckpoint()
    spark.sparkContext.setJobGroup("kneser-ney", "training")
    try:
        kneser_ney.train(counts)
        assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("kneser-ney")) <= 20
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_word_model_leaves_each_text_out(spark):
    """Perplexities equal those of a plain model counted anew for each text from all others of its language."""
    rows = [(0, "a b c a b d", "en", True), (1, "a b c e", "en", True), (2, "b c a b q", "en", True), (3, "a b c", "en", False), (4, None, "en", True),
            (5, "a b z", "de", True), (6, "c a b c", "en", True), (7, "c a b c", "en", True), (8, "a B z", None, True), (9, "a b", None, None)]

    def tokens(text):
        return ["<start>", *(text or "").split(), "<end>"]

    def counted(texts):
        runs = {3: Counter(tuple(t[max(0, i - 2) : i + 1]) for t in map(tokens, texts) for i in range(1, len(t)))}
        for n in (2, 1):
            runs[n] = Counter()
            for run, count in runs[n + 1].items():
                runs[n][run[-n:]] += count if run[-n:][0] == "<start>" else 1
        return runs

    def chance(runs, loss, before, word, n):
        if not n:
            return 1 / word_model.LEAST_WORDS
        before = before[-(n - 1):] if n > 1 else ()
        after = {run: count for run, count in runs[n].items() if run[:-1] == before}
        shorter = chance(runs, loss, before, word, n - 1)
        if not after:
            return shorter
        seen, lost = after.get((*before, word), 0), sum(loss[n][min(count, 3)] for count in after.values())
        return (seen - loss[n][min(seen, 3)] + lost * shorter) / sum(after.values())

    scored = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, learned boolean"), F.col("learned")).collect()
    assert sorted(r["doc_id"] for r in scored) == list(range(len(rows)))
    for r in scored:
        _, text, lang, _ = rows[r["doc_id"]]
        learned = [(i, t) for i, t, other, known in rows if other == lang and known]
        loss = {n: word_model.discounts([sum(c == i for c in runs.values()) for i in (1, 2, 3, 4)]) for n, runs in counted([t for _, t in learned]).items()}
        runs, t = counted([t for i, t in learned if i != r["doc_id"]]), tokens(text)
        total = sum(math.log10(chance(runs, loss, tuple(t[max(0, i - 2) : i]), t[i], 3)) for i in range(1, len(t)))
        assert r["n_tokens"] == len(t) - 1 and r["log_perplexity"] == pytest.approx(-total / (len(t) - 1))


def test_word_model_reads_its_questions_once(spark):
    """The questions hold every distinct run of words, so a second reader would cost much; odd rows are scored all the same."""
    rows = [(1, "a b c", "en"), (1, "a b c", "en"), (1, "b c d", "en"), (None, "a b", None), (2, None, "en"), (3, "", None)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are read again
        scored = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
        found = scored.collect()
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("hashpartitioning(shard") == word_model.ORDER
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found) == Counter([(1, 4), (1, 4), (1, 4), (None, 3), (2, 1), (3, 1)])


def test_classifier_knows_words_not_only_letters(spark):
    """Words that no trusted text holds are unlikely, though their letters follow each other as in trusted words."""
    words = ["lantern", "harbour", "winter", "garden", "morning", "river", "market", "window"]
    mixed = ["lanbour", "harden", "winning", "garter", "mortern", "rivet", "marden", "windour"]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words if i < 60 else mixed, k=80)), "en") for i in range(62)]
    judged = quality_classifier.classify_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int"))
    accepted = {r["doc_id"]: r["accepted"] for r in judged.collect()}
    assert all(accepted[i] for i in range(60)) and not accepted[60] and not accepted[61]


def test_quality_bands_know_words_not_only_letters(spark):
    """Reversed words in capitals, and another language's words, are rejected; so is a text full of symbols."""
    english = ["lantern", "harbour", "winter", "garden", "morning", "river", "market", "window"]
    german = ["laterne", "hafen", "schnee", "garten", "morgen", "fluss", "markt", "fenster"]
    rng = random.Random(3)
    english, german = ([(w + end).upper() for w in words for end in ("", "s", "en")] for words in (english, german))
    texts = [(english, "en")] * 60 + [(german, "de")] * 60 + [([w[::-1] for w in english], "en"), (german, "en"), (english, "de"), ([*english, *"#%&*|$<>"], "en")]
    rows = [(i, " ".join(rng.choices(words, k=80)), lang) for i, (words, lang) in enumerate(texts)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r["doc_id"]: r["kept"] for r in judged.where("not rule_failed").collect()}
    assert len(kept) == len(rows) and all(kept[i] for i in range(120)) and not any(kept[i] for i in range(120, 124))


def test_questions_and_answers_survive_the_shuffle():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**64, 5_000, dtype=np.uint64))
    data = shards.squeezed(keys, ascending=True)
    assert (shards.opened(data, np.uint64, ascending=True) == keys).all() and len(data) < 8 * len(keys)
    facts = np.zeros(5_000, word_model.FACTS)
    facts["count"] = np.arange(5_000) % 3
    data = shards.squeezed(facts)
    assert (shards.opened(data, word_model.FACTS) == facts).all() and len(data) < len(facts)


def test_superminhash_estimates_jaccard():
    rng = np.random.default_rng(1)
    errors = []
    for share in (0.2, 0.5, 0.8, 0.95):
        for _ in range(30):
            both = rng.integers(0, 2**63, 400).astype(np.uint64)
            common = int(400 * share)
            left, right = both[: common + (400 - common) // 2], np.concatenate([both[:common], both[common + (400 - common) // 2 :]])
            table = superminhash.signatures(np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)]))
            errors.append((table[0] == table[1]).mean() - common / 400)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_sketches_of_similar_sets_pass():
    """Sets at the limit of similarity always pass, those far below it hardly ever."""
    rng = np.random.default_rng(2)
    passed = {}
    for share in (0.5, 0.8):
        kept = []
        for size in (5, 40, 400, 3000) * 25:
            common, extra = round(size * share), size - round(size * share)
            both = rng.integers(0, 2**63, size).astype(np.uint64)
            left, right = both[: common + extra // 2], np.concatenate([both[:common], both[common + extra // 2 :]])
            words = superminhash.sketches(superminhash.signatures(np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)])))
            planes = (words[0] ^ words[1]).reshape(superminhash.SKETCH_BITS, -1)
            differ = int(np.bitwise_count(np.bitwise_or.reduce(planes).view(np.uint64)).sum())
            kept.append(differ <= superminhash.most_different(0.8))
        passed[share] = np.mean(kept)
    assert passed[0.8] == 1 and passed[0.5] < 0.05


def test_comparisons_need_few_joins(spark):
    """Every join costs Spark's driver memory, and tables that grow with the input must not be broadcast from there."""
    rows = lambda *found: spark.createDataFrame(found, "id long, group long, n long")
    packed = lambda *items: shards.pack(np.array(items, np.uint64))[: near_duplicates.SET_BYTES * len(items)]
    sets = [(i, 5, packed(*[k << 24 for k in items])) for i, items in enumerate([(1, 2, 3, 4, 5), (1, 2, 3, 4, 5), (6, 7, 8, 9, 10)])]
    links = near_duplicates._links(rows((1, 0, 5), (2, 0, 5)), rows((0, 0, 5)), spark.createDataFrame(sets, "id long, n long, items binary"), 80)
    assert [tuple(r) for r in links.collect()] == [(1, 0)]
    plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Broadcast" not in plan and plan.count("Join") == 2


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(71)}, 100: 100, 101: 100}


def test_ids_are_dropped_exactly(spark):
    # Made-up rows: null and repeated ids, and a column whose name clashes with one used inside.
    rows = [(i if i % 7 else None, f"text {i}", 1) for i in range(3000)] + [(3, "again", 1), (4, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped int")
    left = membership.without_ids(docs, "doc_id", spark.range(0, 3000, 3).selectExpr("cast(id as int) as doc_id"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted((r for r in rows if r[0] is None or r[0] % 3), key=str)
    nothing = spark.createDataFrame([], "doc_id long")
    assert membership.without_ids(docs, "doc_id", nothing).count() == len(rows)


def test_plan_fills_sequences():
    rng = random.Random(2)
    histogram = {rng.randrange(1, 65): rng.randrange(1, 50) for _ in range(40)}
    used: dict[int, list[tuple[int, int]]] = {}
    ranks = dict.fromkeys(histogram, 0)
    for length, first, end, sequence, each, offset in packing.plan_slots(histogram, 64):
        assert first == ranks[length]
        ranks[length] = end
        for rank in range(end - first):
            used.setdefault(sequence + rank // each, []).append((offset + rank % each * length, length))
    assert ranks == histogram
    for pieces in used.values():
        places = sorted(pieces)
        assert [a for a, _ in places] == list(itertools.accumulate([0, *[n for _, n in places[:-1]]])) and sum(places[-1]) <= 64


def test_exchanged_values_are_found(spark):
    question = "Maria buys 12 apples and gives 5 of them to her brother Tom before she walks 3 miles to the market"
    docs = spark.createDataFrame([
        (1, f"Intro words here. {question} and so on"), (2, question.replace("Maria", "Helen").replace("12", "40").replace("5", "9").replace("miles", "km")),
        (3, "Maria walks to the market and buys apples before her brother gives them to Tom"), (4, None), (5, ""),
        (6, question.replace("apples and gives 5", "pears but keeps 5").replace("before she walks", "while he runs")),
    ], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["exact"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): True, (2, 7): False}


def test_a_repeated_name_changed_once_hides_no_leak(spark):
    question = ("Maria buys 12 apples and gives some of them to her brother before she walks slowly along the river to the "
                "old market where Maria meets 5 friends who sell bread and cheese to people from the town")
    once = question.replace("Maria", "Helen", 1)
    docs = spark.createDataFrame([(1, once), (2, once.replace("5", "9")), (3, question)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["exact"] for r in found} == {1: False, 2: False, 3: True}


def test_copies_are_found_in_any_case_and_without_plain_words(spark):
    questions = {1: "What is 12 + 45 * 3", 2: "Anna Berg, Carl Dahl and Eva Falk ran 5 km, 8 km and 12 km in May 2019", 3: "Where did Maria Stone and Peter Wood meet Anna Hill"}
    rows = [(10 * i + k, f"so, {t} ok") for i, q in questions.items() for k, t in enumerate([q, q.lower(), q.upper()])]
    docs = spark.createDataFrame([*rows, (99, "What is 13 + 46 * 4")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(questions.items()), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["exact"]) for r in found) == [(i, i // 10, True) for i, _ in rows]


def test_classifier_tells_held_out_documents_apart(spark):
    """Trusted documents that the model is not counted from pass; noise does not."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    split = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    noise = docs.where("length(text) > 300").limit(100).select((F.col("doc_id") + 10**9).alias("doc_id"), F.translate("text", "etaoinshrdlu", "qzxjkvbwpgfy").alias("text"), "lang")
    judged = quality_classifier.classify_quality(docs.select("doc_id", "text", "lang").union(noise), labels.where(~split)).join(
        labels.where(split).select("doc_id", "quality"), "doc_id", "left")
    shares = judged.agg(F.avg(F.when(F.col("quality") == 1, F.col("accepted").cast("int"))), F.avg(F.when(F.col("doc_id") >= 10**9, F.col("accepted").cast("int")))).first()
    assert shares[0] >= 0.95 and shares[1] <= 0.05


@pytest.mark.parametrize("left", [0, 3])
def test_classifier_keeps_good_text_of_languages_with_few_labels(spark, left):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    french = labels.join(docs.where("lang = 'fr'").select("doc_id"), "doc_id")
    known = labels.join(french, "doc_id", "left_anti").union(french.where("quality = 1").orderBy("doc_id").limit(left))
    judged = quality_classifier.classify_quality(docs, known).join(french.select("doc_id", "quality"), "doc_id")
    shares = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert shares[1] >= 0.95 and shares[0] <= 0.5


def test_quality_bands_reject_noise_and_keep_text(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "lang")
    good = spark.read.parquet(f"{path}/labels.parquet").where("quality = 1").select("doc_id")
    rng = random.Random(4)
    garbled = lambda: " ".join("".join(rng.choices("qzxjkvbwpgfy", k=rng.randrange(2, 9))) for _ in range(200))
    noise = spark.createDataFrame([(10**9 + i, garbled(), "en") for i in range(20)], docs.schema)
    judged = quality_rules.apply_quality_rules(docs.union(noise)).where("not rule_failed")
    kept = lambda rows: rows.agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert kept(judged.join(good, "doc_id")) >= 0.98 and kept(judged.where(F.col("doc_id") >= 10**9)) <= 0.05


def test_pipeline_packs_what_is_left(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, path)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    total = spark.read.parquet(f"{path}/documents.parquet").count()
    assert 0.5 * total < len(ids) <= total
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_quality_bands_reject_labelled_bad_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = quality_rules.apply_quality_rules(spark.read.parquet(f"{path}/documents.parquet")).where("not rule_failed")
    shares = judged.join(spark.read.parquet(f"{path}/labels.parquet").where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share"))
    kept = {r["quality"]: r["share"] for r in shares.collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.25
