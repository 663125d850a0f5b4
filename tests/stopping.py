"""Fault injection that fails a job just before it publishes a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from brewtally.sinks.warehouse import Warehouse


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure before `table` is published or overwritten and assert that the job raises.

    Anything the job published earlier is left in place.
    """

    def inject_failure(original_method):
        def publish_or_fail(warehouse: Warehouse, name: str, *args, **kwargs):
            if name == table:
                raise RuntimeError("stopped on purpose")
            return original_method(warehouse, name, *args, **kwargs)

        return publish_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        for method_name in ("publish", "overwrite"):
            patch.setattr(
                Warehouse, method_name, inject_failure(getattr(Warehouse, method_name))
            )
        yield
