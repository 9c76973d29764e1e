"""Autouse fixture that checks task serialisation in every test of the corpus tools."""

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a task references library code that is not pickled by value.

    Local workers could import that code, but executors without the package cannot.
    """
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler, obj):
        module = str(getattr(obj, "__module__", ""))
        if module.startswith("formguide"):
            assert module.startswith(
                tuple(cloudpickle.list_registry_pickle_by_value())
            ), obj
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)
