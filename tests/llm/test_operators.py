"""Each operator on small tables built here, against a plain computation of the same result."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each_group
from pitchside.llm import attention, quality
from pitchside.llm.attention import Run, Weights, Words
from pitchside.llm.decontamination import find_benchmark_passages
from pitchside.llm.graph import components
from pitchside.llm.html_text import main_text, stretches
from pitchside.llm.likelihood import Subwords, read_ranks, read_slice, score_texts, store_slices, train_language_model
from pitchside.llm.mixing import draw_mixture, mix_targets, source_weight, split_quotas, word_count
from pitchside.llm.near_duplicates import near_duplicates
from pitchside.llm.neighbours import nearest_neighbours
from pitchside.llm.repeats import Suffix, decoded, front_coded, merged, remove_repeats
from pitchside.llm.secrets import linked_spans, strong_spans
from pitchside.llm.sharding import assign_shards, schedule, text_size
from pitchside.session import checkpoint_root

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


BASE = prose(200)
# Made up for these tests: copies, near copies, null, empty and very long texts.
TEXTS = [BASE, BASE, BASE + " extra words here", None, "", "one", "One", prose(20_000), *(prose(60) for _ in range(12)),
         BASE.replace(" ", "\n"), BASE[:700] + prose(90)]


def documents(spark, texts=TEXTS):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 4 else None, 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string, size int")


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**{k: 1 for k in range(2, 21)}, **{k: 100 for k in range(101, 140)}}


def test_near_duplicates_equal_all_pairs(spark):
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for k, t in enumerate(TEXTS)}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(documents(spark), words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_pipeline_decides_by_row_where_ids_are_repeated_or_null(spark, tmp_path):
    other, item = prose(80), prose(12)
    # Made up for this test: whole rows that stand twice, and rows without an id.
    rows = [(2, BASE), (2, BASE), (None, BASE + " extra"), (1, BASE), (None, other), (None, other), (3, None), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(1, BASE), (None, other), (3, None), (3, None), (None, "")], key=repr)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"{other} {item}"), (None, other), (4, item), (4, other)], "doc_id long, text string")
    clean = [tuple(r) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(clean, key=repr) == sorted([(None, other), (4, other)], key=repr)


def test_repeats_equal_a_scan_of_all_windows(spark):
    seen, wanted = set(), {}
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        wanted[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = remove_repeats(documents(spark)).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == wanted


def test_merge_of_front_coded_runs_is_a_sort():
    keys = [bytes(RNG.choices(b"ab", k=RNG.randint(0, 9))) for _ in range(500)]
    runs = [sorted(Suffix(k, n, 0, 1) for n, k in enumerate(keys[i::7])) for i in range(7)]
    coded = [decoded(**front_coded(r)) for r in runs]
    assert [x.key for _, x in merged(coded)] == sorted(keys)


def test_mixture_meets_its_targets_and_agrees_with_a_rerun(spark):
    docs = documents(spark, [prose(RNG.randint(1, 90)) for _ in range(400)] + [None, ""])
    draw = lambda: draw_mixture(docs, F.col("source"), word_count(F.col("text")), F.col("doc_id"), source_weight, 1.5)
    rows = draw().collect()
    assert len(rows) == 402 and sorted(rows) == sorted(draw().collect())
    assert all(len(r["draws"]) <= 2 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * len(r["draws"]) for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"] + 5
    assert mix_targets([10, 100], [9, 1], 1.5, 2) == [20, 145]
    shares = split_quotas(np.array([5, 0, 31]), 8, np.random.default_rng(1))
    assert shares.sum(axis=0).tolist() == [5, 0, 31] and np.ptp(shares.sum(axis=1)) <= 1


def test_shards_keep_groups_and_are_even(spark):
    text = F.coalesce("text", F.lit(""))
    rows = assign_shards(documents(spark), F.md5(text), text_size(F.col("text")), F.col("doc_id"), shards=3).collect()
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert len(rows) == len(TEXTS) and shard[0] == shard[1] and shard[3] == shard[4]
    for k in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    assert schedule([(0, 5), (1, 4), (2, 3), (3, 3), (4, 3)], 2) == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_sharding_and_mixing_store_texts_in_little_space(spark):
    # Made-up texts of 28,800 hexadecimal digits each: they repeat nothing, but a digit needs only half a byte.
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "'web' AS source", "array_join(transform(sequence(1, 900), i -> md5(concat_ws(' ', id, i))), '') AS text")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    for store in (lambda: assign_shards(docs, F.col("doc_id"), text_size(F.col("text")), F.col("doc_id")),
                  lambda: draw_mixture(docs, F.col("source"), word_count(F.col("text")), F.col("doc_id"), source_weight, 1.5)):
        before = stored()
        store()
        assert 0 < stored() - before < 200 * 28_800 * 0.7


def test_benchmark_passages_are_found_with_edits(spark):
    items = [prose(30) for _ in range(20)]
    edited = items[3].split()
    edited[5], edited[20] = "changed", "too"
    docs = documents(spark, [prose(300), prose(50) + " " + items[0].upper() + " " + prose(50), " ".join(edited[:12] + edited[13:]), None])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "the")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(1, 0, 0), (2, 3, 3)}


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 32))
    vectors[7] = vectors[50]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = sum(r["vec_id"] in np.argsort(-cosines[r["query_id"]])[:5] for r in found)
    assert len(found) == 60 and hits >= 54
    assert all(abs(r["score"] - cosines[r["query_id"], r["vec_id"]]) < 1e-12 for r in found)


def test_secrets_and_links():
    # Made-up credentials.
    text = "user_name = anna\nkey Zx9Kq2Lm4Np6Rs8Tu1Vw3Xy5Za7Bc0De\nPASSWORD: hunter22 token=abc"
    strong = strong_spans(text)
    assert [text[x.start:x.end] for x in strong] == ["PASSWORD: hunter22"]
    assert {x.kind for x in linked_spans(text, strong)} == {"identifier", "value"}
    alone = "a long value Zx9Kq2Lm4Np6Rs8Tu1Vw3Xy5Za7Bc0De by itself"
    assert strong_spans(alone) == [] and linked_spans(alone, []) == []


def test_secrets_beside_an_endpoint_alone():
    # Made-up credentials and addresses.
    key = "postgres://db.example.com:5432/main\nkey Zx9Kq2Lm4Np6Rs8Tu1Vw3Xy5Za7Bc0De"
    assert {key[x.start:x.end] for x in linked_spans(key, [])} == {"postgres://db.example.com:5432/main", "Zx9Kq2Lm4Np6Rs8Tu1Vw3Xy5Za7Bc0De"}
    text = "redis://cache.example.com\npassword: hunter22"
    assert [x.kind for x in linked_spans(text, strong_spans(text))] == ["endpoint"]
    assert linked_spans("see https://example.com/Zx9Kq2Lm4Np6Rs8Tu1Vw3Xy5Za7Bc0De", []) == []


def test_main_text_of_pages():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy <div>now</div></div>"
            "<article><h1>A &amp; B</h1><p>Some <b>bold</b>\n text.<br>More<aside>side</aside><p>End.</article><footer>f</footer>")
    assert main_text(page) == "A & B Some bold text. More End."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""
    assert main_text("<div>" + "word " * 40 + "</div><div id=comments>no</div>") == ("word " * 40).strip()


def test_main_text_in_wrappers_named_like_boilerplate():
    for name in ("content has-sidebar", "no-sidebar", "sidebar"):
        for element in ("article", "main"):
            page = f"<body><div class='{name}'><{element}><p>The story.</p></{element}></div><div class=footer>f</div></body>"
            assert main_text(page) == "The story."
    assert main_text("<div class='no-sidebar'><p>" + "word " * 40 + "</p></div>") == ("word " * 40).strip()
    assert main_text("<aside><article>Card</article></aside><article>The story.</article>") == "The story."
    comments = "<p>" + "word " * 40 + "</p><div id=comments><article>A comment.</article></div>"
    assert main_text(comments) == ("word " * 40).strip()


def test_main_text_goes_on_after_an_advert():
    long = ("word " * 40).strip()
    for block in ("p", "div"):
        for advert in ("<div class=ad>Buy</div>", "<aside>Buy</aside><div class=ad><div>now</div></div>"):
            page = (f"<body><div>Top</div><nav>Menu</nav><div><{block}>{long}</{block}>{advert}<{block}>The end.</{block}></div>"
                    "<footer>f</footer><div><p>Imprint</p></div></body>")
            assert main_text(page) == f"{long} The end."


def test_stretches_are_where_window_sums_leave_and_reach_zero():
    for _ in range(300):
        lengths = [RNG.choice((0, 0, 0, 5, 40, 90)) for _ in range(RNG.randint(1, 25))]
        sums = [sum(lengths[k:k + 3]) for k in range(len(lengths))]
        runs, tops = [], []
        for k, total in enumerate(sums):
            if total and (not k or not sums[k - 1]):
                runs.append([k, k])
                tops.append(0)
            if total:
                runs[-1][1], tops[-1] = k + 1, max(tops[-1], total)
        expected = [tuple(r) for r, top in zip(runs, tops, strict=True) if top >= 86 or max(tops) < 86 and top == max(tops)]
        assert stretches(np.array(lengths)) == expected


def test_line_lengths_decide_within_an_article():
    # A short remainder between adverts in other elements is left out, a short title or ending beside long lines is not.
    long = ("word " * 40).strip()
    page = (f"<article><div><h1>Title</h1><p>By me.</p><p>Now.</p><p>{long}</p><p>End.</p></div><div class=ad>Buy</div>"
            "<section><p>Tags</p></section></article>")
    assert main_text(page) == f"Title By me. Now. {long} End."


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    features = rng.random((4_000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality.fit_quality(features[:3_000], labels[:3_000])
    assert ((model.scores(features[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.9
    assert quality.text_features(pa.array([None, "", "a b"])).shape[0] == 3


def single_subwords(words, texts, classes):
    """Words of one subword each in a row; every text begins after word 0."""
    before = np.where(np.append(-1, texts[:-1]) == texts, np.append(0, words[:-1]), 0)
    return Words(np.arange(len(classes)), np.arange(len(classes) + 1)), Run(before, texts, classes[before], classes[words])


def test_attention_gradient_is_the_slope():
    rng = np.random.default_rng(5)
    weights = attention.first_weights(9)._replace(out=rng.normal(0, 0.1, (attention.WIDTH, attention.CLASSES)).astype(np.float32))
    pairs = np.full((attention.CLASSES, attention.CLASSES), -5, np.float32)
    words, run = single_subwords(rng.integers(0, 9, 200), np.repeat([0, 1], 100), np.arange(9))
    loss = lambda w: -attention.log_probabilities(w, pairs, words, run).mean()
    [(part, count)] = run.batches()
    slope = attention.gradients(weights, pairs, weights.vectors[part.words], part, count)
    by_word = np.zeros_like(weights.vectors)
    np.add.at(by_word, part.words, slope.vectors)
    slope = slope._replace(vectors=by_word)
    for name in weights._fields:
        step = getattr(slope, name)
        moved = weights._replace(**{name: getattr(weights, name) - np.float32(0.05) * step})
        assert abs((loss(weights) - loss(moved)) / (0.05 * float((step**2).sum())) - 1) < 0.2


def test_attention_equals_a_loop_over_words():
    rng = np.random.default_rng(8)
    weights = Weights(*(rng.normal(0, 0.3, w.shape).astype(np.float32) for w in attention.first_weights(9)))
    pairs = rng.normal(0, 1, (attention.CLASSES, attention.CLASSES)).astype(np.float32)
    texts = np.repeat(np.arange(6), [1, 3, 40, 900, 500, 7])
    words, run = single_subwords(rng.integers(0, 9, len(texts)), texts, np.arange(9))
    found = attention.log_probabilities(weights, pairs, words, run)
    query, key, value = np.split(weights.vectors[run.words].astype(float), 3, axis=1)
    new = attention.NEW
    for k in range(len(texts)):
        seen = [j for j in range(max(0, (k // new - 1) * new), k + 1) if texts[j] == texts[k]]
        weight = np.exp([query[k] @ key[j] / 4 + weights.distance[k - j] for j in seen])
        scores = weight @ value[seen] / weight.sum() @ weights.out + pairs[run.classes[k]]
        assert abs(found[k] - (scores[run.following[k]] - np.log(np.exp(scores).sum()))) < 1e-4


def trained(spark, texts, partitions=4):
    ranks = read_ranks()
    rows = spark.createDataFrame([(1, False, t) for t in texts], "doc_id long, held_out boolean, text string").coalesce(partitions)
    return train_language_model(store_slices(rows, ranks), max(ranks.values()) + 2), ranks


def chances(model, texts, ranks, known=()):
    """Chances of the words of texts where training texts hold each of the known words equally often."""
    subwords = Subwords(ranks)
    part = read_slice(pa.array(texts), subwords)
    held = np.isin(part.distinct, read_slice(pa.array([" ".join(known)]), subwords).distinct)
    sizes = np.bincount(model.leads[part.subwords[part.begin[:-1]]], held, attention.CLASSES)
    return model._replace(sizes=sizes).chances(part.words, part.firsts, part.subwords, part.begin, held)


def test_frequent_subwords_of_all_texts_have_classes(spark):
    # Made up for this test: many copies of one text, and fewer texts with more of other subwords.
    for copied, other in (("apple pear", "stone river"), ("stone river", "apple pear")):
        model, ranks = trained(spark, [copied] * 2_500 + [f"{other} " * 5_000])
        assert all(model.leads[ranks[f" {w}".encode()]] < attention.CLASSES - 1 for w in f"{copied} {other}".split())


def test_attention_learns_from_every_text(spark):
    # Made up for this test: only later texts hold a pattern that counts of neighbours can't tell.
    texts = ["stone", *(" ".join(RNG.choice((["apple", "stone", "pear"], ["river", "stone", "house"])) * 20) for _ in range(400))]
    model, ranks = trained(spark, texts, 1)
    blind = model._replace(weights=attention.first_weights(len(model.leads)))
    given = ["apple stone pear " * 10, "river stone house " * 10]
    assert np.log10(chances(model, given, ranks) / chances(blind, given, ranks)).mean() > 0.02


def test_chances_of_next_words_add_up_to_one(spark):
    # Made up for this test: a closed vocabulary, with words of one and of several subwords.
    known = ["apple", "apples", "stone", "stonecutter", "river", "zyxq", "a"]
    model, ranks = trained(spark, [" ".join(RNG.choices(known, k=30)) for _ in range(3_000)])
    for before in ("", "apple", "stonecutter zyxq river"):
        width = len(before.split()) + 2
        found = chances(model, [f"{before} {w}" for w in known], ranks, known)
        whole = found[width - 2::width].sum() + chances(model, [before], ranks, known)[-1]
        assert 0.97 < whole <= 1.0001
    assert np.allclose(np.exp(model.steps.astype(float)).sum(axis=1), 1, atol=1e-4)
    assert np.allclose(np.bincount(model.leads, np.exp(model.shares)), 1)


def test_attention_tells_subwords_of_one_class_apart():
    # Two words share a class; which of them stood two places before decides what follows.
    rng, classes = np.random.default_rng(6), np.array([0, 1, 2, 3, 3])
    texts = np.repeat(np.arange(3_000), 3)
    words, run = single_subwords(np.array([(3 + k, 2, k) for k in rng.integers(0, 2, 3_000)]).ravel(), texts, classes)
    pairs = np.zeros((attention.CLASSES, attention.CLASSES), np.float32)
    weights = attention.train(attention.first_weights(5), pairs, words, run, 0.02, 20)
    assert attention.log_probabilities(weights, pairs, words, run)[2::3].mean() > np.log(0.9)  # half at best if they looked the same


def test_scores_of_texts(spark):
    found = {r["doc_id"]: r for r in score_texts(documents(spark), F.col("doc_id") == 8, read_ranks()).collect()}
    words = {k: [*(t or "").lower().split(), None] for k, t in enumerate(TEXTS)}
    training = [w for k, own in words.items() if k != 8 for w in own]
    size, distinct = len(training), len(set(training))
    for k, own in words.items():
        base = sum(np.log10((training.count(w) + 0.1) / (size + 0.1 * (distinct + 1))) for w in own[:100])
        row = found[k]
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), size) and row["score"] < 0
        assert len(own) > 100 or abs(row["base_score"] - base) < 1e-6


def test_scores_of_no_texts(spark):
    assert score_texts(documents(spark, []), F.col("doc_id") == 8, read_ranks()).count() == 0
    [row] = score_texts(documents(spark, [None]), F.col("doc_id") == 0, read_ranks()).collect()  # nothing to learn from
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (1, 0, 0) and np.isfinite([row["base_score"], row["score"]]).all()
