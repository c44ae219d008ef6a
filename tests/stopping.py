"""Inject a write failure to simulate a job crashing mid-run."""

from contextlib import contextmanager
from types import ModuleType

import pytest

from stayline.sinks.tables import write_table


@contextmanager
def stop_before_writing(module: ModuleType, path_part: str):
    """Raise when ``module`` is about to write to a path containing ``path_part``, and assert that the job fails."""

    def write_or_raise(df, path, *args, **kwargs):
        if path_part in path:
            raise InterruptedError("stopped on purpose")
        write_table(df, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(module, "write_table", write_or_raise)
        yield
