"""Turns, log and undo records of the runs that write one set of stored tables.

All of it is kept as small files in a folder beside the tables, so it holds across
sessions and machines:

- Every run asks for its turn in a file of its own, which it touches until it ends. It
  waits while an earlier run date is waiting or another run holds the turn. A
  run that stopped touching its file for ``lease`` seconds is taken for dead and
  holds up nobody.
- Before a run changes a table it notes where the table's rows lay. That note brings
  them back in :meth:`RunQueue.undo`. A run that follows an unfinished one keeps its
  notes, so that both are undone together.
- A finished run logs the rows it wrote to each table and when it began and ended.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "run_date date, table_name string, rows_written long, started_at timestamp, ended_at timestamp"


class SharedFolder:
    """Small text files in a folder that all machines see."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = self._hadoop.Path(path)
        self._files = self.path.getFileSystem(conf)
        self.path = self._files.makeQualified(self.path)
        self._context = self._hadoop.FileContext.getFileContext(self.path.toUri(), conf)
        self._files.mkdirs(self.path)

    def _at(self, name: str):
        return self._hadoop.Path(self.path, name)

    def write(self, name: str, text: str) -> None:
        """Puts the whole text in place at once; a reader finds the old or the new one."""
        part = self._at(f".{name}-{uuid.uuid4().hex}")
        out = self._files.create(part)
        out.write(text.encode())
        out.close()
        replace = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        replace[0] = self._hadoop.Options.Rename.OVERWRITE
        self._context.rename(part, self._at(name), replace)

    def read(self, name: str) -> str | None:
        if not self._files.exists(self._at(name)):
            return None
        source = self._files.open(self._at(name))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def changed(self) -> dict[str, int]:
        """Names of all files with the time of their last change in milliseconds."""
        return {f.getPath().getName(): f.getModificationTime() for f in self._files.listStatus(self.path)
                if not f.getPath().getName().startswith(".")}

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), False)


class Run:
    """One run's place in the queue. Its turn lasts as long as its ``with`` block."""

    def __init__(self, queue: RunQueue, run_date: dt.date) -> None:
        self.queue, self.run_date = queue, run_date
        self.key = f"{run_date.isoformat()}-{uuid.uuid4().hex}"
        self.rows: dict[str, int] = {}
        self._over = threading.Event()
        self._lock = threading.Lock()
        self._touch()
        threading.Thread(target=self._keep_alive, daemon=True).start()

    def _touch(self) -> None:
        self.queue.turns.write(f"{self.key}.asked", "")

    def _keep_alive(self) -> None:
        while not self._over.wait(self.queue.lease / 4):
            with self._lock:
                if not self._over.is_set():
                    self._touch()

    def _others(self, kind: str) -> list[str]:
        """Keys of the other living runs that asked for or claimed the turn."""
        with self._lock:
            self._touch()
        files = self.queue.turns.changed()
        oldest = files[f"{self.key}.asked"] - 1000 * self.queue.lease
        keys = [name.rpartition(".")[0] for name in files if name.endswith(kind)]
        return [k for k in keys if k != self.key and files.get(f"{k}.asked", 0) >= oldest]

    def __enter__(self) -> Run:
        try:
            self._wait()
            self.started_at = dt.datetime.now(dt.timezone.utc)
            self.queue._begin(self.key)
        except BaseException:
            self._leave()
            raise
        return self

    def _wait(self) -> None:
        # Two runs may claim at once: the later one then steps back and the earlier one waits for that.
        claimed = False
        while True:
            if not claimed and not any(k < self.key for k in self._others(".asked")):
                self.queue.turns.write(f"{self.key}.claimed", "")
                claimed = True
            if claimed:
                rivals = self._others(".claimed")
                if not rivals:
                    break
                if any(k < self.key for k in rivals):
                    self.queue.turns.remove(f"{self.key}.claimed")
                    claimed = False
            time.sleep(self.queue.poll)

    def __exit__(self, kind, error, trace) -> None:
        try:
            if kind is None:
                self.queue._finish(self)
        finally:
            self._leave()

    def _leave(self) -> None:
        with self._lock:
            self._over.set()
            for end in (".claimed", ".asked"):
                self.queue.turns.remove(self.key + end)

    def keep(self, table: str, places: dict[str, object]) -> dict[str, object]:
        """Notes where rows lay before this run moves them; returns what the notes say of this table by now."""
        notes = json.loads(self.queue.undo_notes.read(table) or "{}")
        group = self.queue.state()["group"]
        places = places | (notes["places"] if notes.get("group") == group else {})
        self.queue.undo_notes.write(table, json.dumps({"group": group, "places": places}))
        return places


class RunQueue:
    """The runs on the tables beside ``folder``, one at a time in order of run date.

    ``lease`` is how long a silent run counts as alive, ``poll`` how often a waiting
    one looks, both in seconds.
    """

    def __init__(self, spark: SparkSession, folder: str, lease: float = 120.0, poll: float = 0.1) -> None:
        self.spark, self.folder, self.lease, self.poll = spark, folder, lease, poll
        self.turns = SharedFolder(spark, f"{folder}/turns")
        self.undo_notes = SharedFolder(spark, f"{folder}/undo")
        self.finished = SharedFolder(spark, f"{folder}/log")

    def ask(self, run_date: dt.date) -> Run:
        """Takes a place in the queue; enter the result to wait for the turn."""
        return Run(self, run_date)

    def state(self) -> dict[str, str]:
        return json.loads(self.undo_notes.read("state") or '{"group": "", "step": "done"}')

    def _set(self, group: str, step: str) -> None:
        self.undo_notes.write("state", json.dumps({"group": group, "step": step}))

    def _begin(self, key: str) -> None:
        state = self.state()
        if state["step"] == "undoing":
            raise RuntimeError("an undo of the last run was stopped; finish it with undo() first")
        self._set(state["group"] if state["step"] == "running" else key, "running")

    def _finish(self, run: Run) -> None:
        ended_at = dt.datetime.now(dt.timezone.utc)
        self.finished.write(run.key, "\n".join(json.dumps({
            "run_date": run.run_date.isoformat(), "table_name": table, "rows_written": rows,
            "started_at": run.started_at.isoformat(), "ended_at": ended_at.isoformat()}) for table, rows in run.rows.items()))
        self._set(self.state()["group"], "done")

    def undo(self, restore: Callable[[str, dict[str, object]], None]) -> list[str]:
        """Calls ``restore(table, places)`` for every table that the last run changed; returns their names.

        A stopped undo is finished by calling this again; until then no run begins. A
        second undo changes nothing, as only one run's data is kept.
        """
        state = self.state()
        if state["step"] == "undone":
            return []
        self._set(state["group"], "undoing")
        changed = []
        for table in sorted(self.undo_notes.changed()):
            notes = json.loads(self.undo_notes.read(table))
            if table != "state" and notes["group"] == state["group"]:
                restore(table, notes["places"])
                changed.append(table)
        self._set(state["group"], "undone")
        return changed

    def log(self) -> DataFrame:
        """One row per finished run and table."""
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/log")
