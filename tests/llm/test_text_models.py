"""Quality, toxicity and fingerprints on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skymood.llm.fingerprints import digest_likeness, fingerprint, likeness, quartile_digests
from skymood.llm.quality import LEAST_VARIANCE, SHRINKAGE, fit_quality, quality_score, text_statistics, with_statistics
from skymood.llm.toxicity import ToxicityModel, fit_toxicity, fold, toxicity_score

ODD = [None, "", " ", "\n\n", "é" * 5000, "\x00\x01", "word"]


def prose(rng, words):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "tur"], k=rng.randint(1, 3))) for _ in range(words)) + "."


def test_quality_separates_shouting_from_prose_on_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(5, 200)), 1) for i in range(150)]
    rows += [(i + 150, prose(rng, rng.randint(5, 200)).upper().replace(" ", "!! "), 0) for i in range(50)]
    frame = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    model = fit_quality(frame.where("doc_id % 4 <> 0"))
    tested = frame.where("doc_id % 4 = 0").select("quality", (quality_score(model, F.col("statistics")) >= 0.5).cast("int").alias("p")).collect()
    assert np.mean([r.quality == r.p for r in tested]) > 0.95


def test_quality_without_labels_and_for_odd_texts(spark):
    frame = with_statistics(spark.createDataFrame([(t, None) for t in ODD], "text string, quality int"))
    model = fit_quality(frame)
    scores = [r[0] for r in frame.select(quality_score(model, F.col("statistics"))).collect()]
    assert scores == [0.5] * len(ODD)
    assert text_statistics(pa.array([], pa.string())).shape[0] == 0


def test_toxic_terms_are_learned_and_found_in_disguise(spark):
    rng = random.Random(2)
    # Made-up insults among made-up prose.
    rows = []
    for i in range(300):
        text = prose(rng, 40).split()
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["blorgid", "zunkface"]))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    texts = ["you BL0RG1D ka lo", "you blоrgіd ka lo", "Zunkface, ka", "ka lo mi ne", *ODD]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(toxicity_score(model, F.col("t"))).collect()]
    assert min(found[:3]) >= 0.7 and max(found[3:]) < 0.7
    assert fold("1D10T") == fold("idiot")
    nothing = fit_toxicity(docs.select("doc_id", "text").limit(0), docs.select("doc_id", "toxic"))
    assert nothing.score("blorgid") < 0.7


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edits(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz "
    texts = ["".join(rng.choices(letters, weights=[rng.random() ** 3 for _ in letters], k=1500)) for _ in range(20)]
    edited = [t[:-200] + u[:200] for t, u in zip(texts, texts[1:] + texts[:1])]
    a, b = quartile_digests(pa.array(texts)), quartile_digests(pa.array(edited))
    assert quartile_digests(pa.array(texts[::-1]))[::-1] == a
    assert (digest_likeness(a, a) == 1).all()
    assert digest_likeness(a, b).mean() > digest_likeness(a, a[1:] + a[:1]).mean() + 0.1
    rows = spark.createDataFrame([(t,) for t in ODD], "t string").select(fingerprint(F.col("t")).alias("f")).select(
        "f", likeness(F.col("f"), F.lit(None).cast("string")).alias("n")).collect()
    assert rows[0].f == rows[1].f and all(r.n is None for r in rows)


def test_quality_scores_equal_densities_computed_directly(spark):
    rng = random.Random(4)
    rows = [(prose(rng, rng.randint(0, 80)), 1) for _ in range(90)] + [(prose(rng, 30).upper() + "!" * i, 0) for i in range(40)]
    rows += rows[:5] + [("no label", None), ("another label", 7)]  # repeated rows count again
    frame = with_statistics(spark.createDataFrame(rows, "text string, quality int").withColumn("statistics", F.lit("replaced")))
    got = [r[0] for r in frame.select(quality_score(fit_quality(frame), F.col("statistics"))).collect()]
    x, labels = text_statistics(pa.array([t for t, _ in rows])), np.array([-1 if q is None else q for _, q in rows])
    known = x[(labels == 0) | (labels == 1)]
    size, logs = x.shape[1], []
    for k in (0, 1):
        own = x[labels == k]
        weight = max(SHRINKAGE, size / (size + len(own)))
        target = np.diag(np.maximum(known.var(axis=0), LEAST_VARIANCE))
        covariance = (1 - weight) * np.cov(own.T, bias=True) + weight * target + LEAST_VARIANCE * np.eye(size)
        apart = x - own.mean(axis=0)
        distance = (apart * np.linalg.solve(covariance, apart.T).T).sum(axis=1)
        logs.append(np.log((len(own) + 1) / (len(known) + 2)) - (distance + np.linalg.slogdet(covariance)[1]) / 2)
    assert np.allclose(got, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700))), atol=1e-6)


def test_fingerprints_equal_a_direct_count_of_triplets():
    rng = random.Random(5)
    texts = ["", "ab", "abc", "é\U0001F600" * 40, *(prose(rng, rng.randint(1, 300)) for _ in range(20))]
    for text, digest in zip(texts, quartile_digests(pa.array(texts)), strict=True):
        data, counts = text.encode(), [0] * 256
        for i in range(len(data) - 2):
            counts[int.from_bytes(data[i:i + 3], "little") * 0x9E3779B1 % 2**32 >> 24] += 1
        bounds = [sorted(counts)[k - 1] for k in (64, 128, 192)]
        digits = "".join(f"{sum(n > b for b in bounds):02b}" for n in counts)
        assert digest == f"{round(16 * np.log2(1 + len(data))):03x}{int(digits, 2):0128x}"


def test_toxic_weight_equals_a_plain_search():
    # Made-up terms.
    weights = {" blor": 2.0, " blorgid ": 1.5, " zunk ": 3.0, " fid ": 0.5}
    model = ToxicityModel(weights, slope=4.0, offset=-3.0, exceptions=("zunk bin", "unknown phrase"))
    rng = random.Random(6)
    for _ in range(300):
        text = " ".join(rng.choices(["blorgid", "BL0RG", "zunk", "zunk bin", "fid", "fid fid", "afid", "ka", "lo, mi"], k=rng.randint(0, 12)))
        folded = fold(text)
        terms = weights | {fold("zunk bin"): -weights[" zunk "]}
        total = sum(weight for at in range(len(folded)) for term, weight in terms.items() if folded.startswith(term, at))
        assert np.isclose(model.density(text), max(total, 0) / (10 + folded.count(" ")) ** 0.5)
    assert model.density("a zunk bin") == 0 < model.density("a zunk")
    assert model.score("zunk " + "ka " * 500_000) < model.score("zunk ka")


def test_toxicity_of_repeated_rows_and_null_keys(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 20) + (" zunkface" if i % 2 else "")) for i in range(60)]  # a made-up insult
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.range(60).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    odd = spark.createDataFrame([(None, "zunkface"), (99, None)], docs.schema)
    once = fit_toxicity(docs, labels)
    again = fit_toxicity(docs.union(docs).union(odd).withColumn("label", F.lit("other")), labels.union(labels))
    assert once.weights and again.weights == once.weights and np.isclose(again.slope, once.slope)
