"""EM fits and bounds in batches give what MLlib gives."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA

from topicmill.operators import corpus as C
from topicmill.operators import em
from topicmill.operators import evaluate as E
from topicmill.operators import lda as L


@pytest.fixture(scope="module")
def counted(spark):
    """90 made-up documents of 1 to 30 words, partitioned for a fit, and their vocabulary."""
    rows = [(f"d{i:02d}", [f"w{(i * i + j * (i % 7 + 1)) % 40:02d}" for j in range(i % 30 + 1)]) for i in range(90)]
    docs = spark.createDataFrame(rows, "review_id string, terms array<string>")
    vocabulary = C.Vocabulary([f"w{i:02d}" for i in range(40)], [1] * 40)
    data = L.training_input(C.vectorize(docs, vocabulary), 20).persist()
    yield data, vocabulary
    data.unpersist()


@pytest.mark.parametrize("block_pairs", [1, 100_000])
def test_em_equals_mllib(counted, monkeypatch, block_pairs):
    data, vocabulary = counted
    monkeypatch.setattr(em, "BLOCK_PAIRS", block_pairs)
    want = LDA(k=3, maxIter=7, seed=5, optimizer="em", docConcentration=[2.0], topicConcentration=1.2).fit(data)
    got = L.fit_topics(data, vocabulary, L.EM, k=3, alpha=2.0, beta=1.2, iterations=7, seed=5, checkpoint_interval=3,
                       prepared=True)
    assert np.allclose(got.model.topicsMatrix().toArray(), want.topicsMatrix().toArray(), rtol=1e-9, atol=1e-9)
    assert E.training_log_likelihood(got) == pytest.approx(want.trainingLogLikelihood(), rel=1e-9)


def test_blocks_hold_no_random_start():
    """A pair takes a few bytes, not a share for each topic; a partition's first block alone has its number."""
    terms, counts = pa.array([[1, 5, 7]] * 1000, pa.list_(pa.int32())), pa.array([[1.0, 2.0, 1.0]] * 1000)
    batch = pa.RecordBatch.from_arrays([pa.array([4] * 1000, "int32"), terms, counts], ["part", "terms", "counts"])
    first, second = (found.column(0)[0].as_py() for found in em.packed_blocks(iter([batch, batch])))
    assert len(first) < 3000 * 8
    assert [pickle.loads(block)[0] for block in (first, second)] == [4, None]


def test_other_counts_stay_exact():
    for counts in ([0.5, 1.0], [300.0, 1.0], [255.0, 1.0]):
        assert em.small_counts(np.array(counts)).tolist() == counts


@pytest.mark.parametrize("optimizer", L.OPTIMIZERS)
def test_growing_fit_equals_fits_from_the_start(spark, counted, optimizer):
    data, vocabulary = counted
    with L.growing_fit(spark) as growing:
        for iterations in (2, 2, 5):
            got, want = (L.fit_topics(data, vocabulary, optimizer, k=3, iterations=iterations, checkpoint_interval=2,
                                      prepared=True, growing=fit) for fit in (growing, None))
            assert np.allclose(got.model.topicsMatrix().toArray(), want.model.topicsMatrix().toArray(), rtol=1e-9, atol=1e-9)
            assert got.extra == pytest.approx(want.extra, rel=1e-9)


@pytest.mark.parametrize("optimizer", L.OPTIMIZERS)
def test_bound_equals_mllib(counted, optimizer):
    """MLlib infers each mixture from a random start, up to a tolerance, so its own bound varies a little."""
    data, vocabulary = counted
    model = L.fit_topics(data, vocabulary, optimizer, k=3, iterations=5, prepared=True)
    prior = E.topic_prior_term(model, data)
    assert E.log_likelihood(model, data) - prior == pytest.approx(model.model.logLikelihood(data) - prior, rel=1e-4)
    assert E.log_likelihood(model, data.limit(0)) == pytest.approx(prior, rel=1e-12)


@pytest.mark.parametrize("optimizer", L.OPTIMIZERS)
def test_steps_take_a_task_for_each_core(spark, counted, optimizer):
    """Each task passes on a whole topic matrix, so their number must not grow with the input's partitions."""
    data, vocabulary = counted
    context = spark.sparkContext
    context.setJobGroup(f"fit-{optimizer}", "steps of a fit")
    try:
        L.fit_topics(data, vocabulary, optimizer, k=3, iterations=2, prepared=True)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    last = status.getJobInfo(max(status.getJobIdsForGroup(f"fit-{optimizer}")))
    assert data.rdd.getNumPartitions() == 20
    assert status.getStageInfo(max(last.stageIds)).numTasks == context.defaultParallelism
