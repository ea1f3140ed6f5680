from __future__ import annotations

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert (
            module.partition(".")[0] != "nextbuy"
        ), f"a task would import {module}.{name}"
        if module == Broadcast.__module__:
            # Broadcast variables only resolve on workers, so use the broadcast ID as a placeholder.
            return int
        return super().find_class(module, name)


@pytest.fixture
def bare_executors(monkeypatch):
    """Fail if a serialized task would require this library to be installed on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_validate(serializer, task) -> bytes:
        pickled = original_dumps(serializer, task)
        _LibraryFreeUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_validate)
