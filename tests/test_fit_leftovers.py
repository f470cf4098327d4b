"""EM fits and sweeps: checkpoint files, unfinished runs and changed grids."""

from __future__ import annotations

import pytest

from topicmill.functions.hashing import TRAIN
from topicmill.operators import corpus as C
from topicmill.operators import lda as L
from topicmill.session import checkpoint_root
from topicmill.sources import fs


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [["cat", "dog"] * 3, ["ship", "port"] * 3, ["cat", "bird"], ["port", "sail"]] * 5
    rows = [(str(i), t, TRAIN if i % 5 else "test") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "review_id string, terms array<string>, split string")
    return C.Corpus(docs, C.Vocabulary.collect(C.vocabulary_frame(docs)))


def test_em_fits_leave_no_files_and_keep_the_folder(spark, corpus):
    before = checkpoint_root(spark), spark.sparkContext.getCheckpointDir()
    for _ in range(3):
        L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, L.EM, k=2, iterations=12, checkpoint_interval=3)
    assert (checkpoint_root(spark), spark.sparkContext.getCheckpointDir()) == before
    assert not fs.list_names(spark, spark.sparkContext.getCheckpointDir())


def test_folder_without_a_setting(spark, tmp_path):
    """Where no folder is set, the path stays the same after each use, and a cluster without shared storage is refused."""
    class Context:
        master, folder = "local[2]", None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, path):
            self.folder = f"{path}/own"

    class Session:
        conf, sparkContext = {"spark.sql.warehouse.dir": "file:/warehouse"}, Context()

    session = Session()
    assert [checkpoint_root(session) for _ in range(3)] == ["file:/warehouse/checkpoints/own"] * 3
    session.sparkContext = Context()
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
    session.conf = {"spark.sql.warehouse.dir": "hdfs://name/warehouse"}
    assert checkpoint_root(session) == "hdfs://name/warehouse/checkpoints/own"
