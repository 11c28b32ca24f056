"""An upsert target for streams without a table format that supports MERGE.

The customer state (one winning version per key, tombstones included) is
stored under one folder as

- ``snapshot/upto=<b>/``: the compacted state after batch ``b``;
- ``batch/epoch=<e>/id=<b>/``: the per-key winners of micro-batch ``b``,
  grouped by compaction epoch ``e = b // compact_every``.

Reading the state takes the newest complete snapshot and the batches after
it, and keeps the newest version per key. Merging is associative,
commutative and idempotent, so a replayed batch (the same id rewritten with
the same rows) changes nothing, and batches may be of any size. At the end
of every epoch the state is folded into a new snapshot; the compaction
reads the previous epoch's snapshot by name and lists only its own epoch,
so its cost does not grow with the number of batches already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.changes import STATE_COLUMNS, latest_state
from silverline.sources import fs

INITIAL = -1


class MergeLog:
    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 10):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.compact_every = max(int(compact_every or 0), 0)
        self._epoch_size = self.compact_every or 10

    # ---- layout -------------------------------------------------------------

    def _snapshot_path(self, upto: int) -> str:
        return f"{self.folder}/snapshot/upto={upto}"

    def _epoch_path(self, epoch: int) -> str:
        return f"{self.folder}/batch/epoch={epoch}"

    def _batch_path(self, batch_id: int) -> str:
        return f"{self._epoch_path(batch_id // self._epoch_size)}/id={batch_id}"

    def _complete_children(self, path: str, prefix: str) -> list[int]:
        out = []
        for name in fs.child_dirs(self.spark, path):
            if name.startswith(prefix) and fs.is_complete(self.spark, f"{path}/{name}"):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def _snapshots(self) -> list[int]:
        return self._complete_children(f"{self.folder}/snapshot", "upto=")

    def _epochs(self) -> list[int]:
        names = fs.child_dirs(self.spark, f"{self.folder}/batch")
        return sorted(int(n[len("epoch="):]) for n in names if n.startswith("epoch="))

    def _batches_in(self, epoch: int) -> list[int]:
        return self._complete_children(self._epoch_path(epoch), "id=")

    # ---- writing --------------------------------------------------------------

    def next_batch_id(self) -> int:
        """One past the newest stored batch or snapshot (0 for an empty log)."""
        ids = list(self._snapshots())
        epochs = self._epochs()
        if epochs:
            ids += self._batches_in(epochs[-1])
        return max(ids) + 1 if ids else 0

    def initialize(self, state: DataFrame) -> None:
        """Write the starting state once; a restart keeps the existing one."""
        if not self._snapshots():
            state.select(*STATE_COLUMNS).write.mode("overwrite").parquet(self._snapshot_path(INITIAL))

    def write_batch(self, versions: DataFrame, batch_id: int) -> None:
        """Store the per-key winners of one micro-batch; replays overwrite it."""
        latest_state(versions).write.mode("overwrite").parquet(self._batch_path(batch_id))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Fold the state up to batch ``upto`` (the end of an epoch) into a snapshot."""
        epoch = upto // self._epoch_size
        previous = epoch * self._epoch_size - 1
        if fs.is_complete(self.spark, self._snapshot_path(previous)):
            base = previous
        else:
            earlier = [s for s in self._snapshots() if s <= previous]
            base = earlier[-1] if earlier else None
        merged = self._union(base, upto)
        if merged is not None:
            latest_state(merged).write.mode("overwrite").parquet(self._snapshot_path(upto))

    # ---- reading --------------------------------------------------------------

    def _union(self, base: int | None, upto: int | None) -> DataFrame | None:
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(self._snapshot_path(base)))
        first_epoch = 0 if base is None else max(base + 1, 0) // self._epoch_size
        for e in self._epochs():
            if e < first_epoch or (upto is not None and e > upto // self._epoch_size):
                continue
            for b in self._batches_in(e):
                if (base is None or b > base) and (upto is None or b <= upto):
                    parts.append(self.spark.read.parquet(self._batch_path(b)))
        if not parts:
            return None
        out = parts[0].select(*STATE_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*STATE_COLUMNS))
        return out

    def state(self) -> DataFrame:
        """The current state: newest version per key, tombstones included."""
        snaps = self._snapshots()
        merged = self._union(snaps[-1] if snaps else None, None)
        if merged is None:
            raise FileNotFoundError(f"no state under {self.folder}")
        return latest_state(merged)

    def live(self) -> DataFrame:
        return self.state().where(~F.col("is_delete"))
