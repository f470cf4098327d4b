"""Online fits and inferred mixtures give what MLlib gives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array

from topicmill.operators import corpus as C
from topicmill.operators import lda as L
from topicmill.operators import mixtures as M


@pytest.fixture(scope="module")
def counted(spark):
    """90 made-up documents of 1 to 30 words, partitioned for a fit, and their vocabulary."""
    rows = [(f"d{i:02d}", [f"w{(i * i + j * (i % 7 + 1)) % 40:02d}" for j in range(i % 30 + 1)]) for i in range(90)]
    docs = spark.createDataFrame(rows, "review_id string, terms array<string>")
    vocabulary = C.Vocabulary([f"w{i:02d}" for i in range(40)], [1] * 40)
    data = L.training_input(C.vectorize(docs, vocabulary), 20).persist()
    yield data, vocabulary
    data.unpersist()


@pytest.mark.parametrize("rate", [0.01, 0.05, 1.0])
def test_online_equals_mllib(counted, rate):
    """At the rate of 0.01 some mini-batches are empty."""
    data, vocabulary = counted
    want = LDA(k=3, maxIter=7, seed=5, optimizer="online", docConcentration=[0.1], topicConcentration=0.2,
               subsamplingRate=rate).fit(data)
    got = L.fit_topics(data, vocabulary, L.ONLINE, k=3, alpha=0.1, beta=0.2, iterations=7, seed=5, subsampling_rate=rate,
                       prepared=True)
    assert np.allclose(got.model.topicsMatrix().toArray(), want.topicsMatrix().toArray(), rtol=1e-8)
    assert np.allclose(got.model.estimatedDocConcentration(), want.estimatedDocConcentration(), rtol=1e-8)
    mllib = want.transform(data).select("review_id", vector_to_array("topicDistribution")).collect()
    ours = M.topic_mixtures(got, data, ["review_id"]).select("review_id", "topic_distribution").collect()
    assert [r[0] for r in ours] == [r[0] for r in mllib]
    assert np.allclose([r[1] for r in ours], [r[1] for r in mllib], atol=1e-6)


def test_fit_reads_its_input_once(spark, counted):
    """Mini-batches are drawn from decoded vectors, not from another pass over the input."""
    data, vocabulary = counted
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = data.select("review_id", "features").schema
    plain = data.select("review_id", "features").mapInArrow(passed, schema)
    L.fit_topics(plain, vocabulary, L.ONLINE, k=3, iterations=5, prepared=True)
    assert read.value == 90
