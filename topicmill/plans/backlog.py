"""The backlog of hyper-parameter files: every waiting grid, for both optimizers, in one job.

A file that can't be run is rejected with the reason, and a fit that breaks off is reported;
neither stops the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import corpus as C
from ..operators import lda as L
from ..session import fresh_path
from ..sources.grids import GridError, load_runs
from ..sources.tables import Tables
from .sweep import run_sweep

FOLDERS = {"em/": L.EM, "online/": L.ONLINE}
BACKLOG_SCHEMA = ("grid_path string, run_id int, optimizer string, alpha double, beta double, k int, iterations int, "
                  "status string, fit_seconds double, reason string")


def optimizer_of(grid_path: str) -> str | None:
    """The optimizer that a grid file is for, by its folder."""
    return next((opt for folder, opt in FOLDERS.items() if grid_path.startswith(folder)), None)


def sweep_backlog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every run of every valid grid file; one row per run, and one per rejected file.

    All files share one prepared corpus. Each has a folder of its own under ``out_dir``, named
    like the file, with the topics of each run and the run statistics.
    """
    t = Tables(spark, data_dir)
    base, grids = out_dir or fresh_path(spark, "sweep-backlog"), t.run_grids()
    rows, waiting = [], {}
    for path in sorted(r["grid_path"] for r in grids.select("grid_path").collect()):
        opt = optimizer_of(path)
        try:
            if opt is None:
                raise GridError(f"the folder of {path!r} names no optimizer; use one of {sorted(FOLDERS)}")
            waiting[path] = load_runs(grids, path, opt)
        except GridError as error:
            rows.append((path, None, opt, None, None, None, None, "rejected", None, str(error)))
    corpus = C.build_corpus(t.reviews(), t.lexicon())
    try:
        for path, runs in waiting.items():
            opt = optimizer_of(path)
            result = run_sweep(corpus, runs, opt, f"{base}/{path}", keep_going=True)
            seconds = {r["run_id"]: r["fit_seconds"] for r in result.records}
            for r in runs:
                error = result.failures.get(r.run_id)
                outcome = ("failed", None, f"{type(error).__name__}: {error}") if error else ("fitted", seconds[r.run_id], None)
                rows.append((path, r.run_id, opt, r.alpha, r.beta, r.k, r.iterations, *outcome))
    finally:
        corpus.release()
    return spark.createDataFrame(rows, BACKLOG_SCHEMA)
