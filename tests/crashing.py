"""Helpers for injecting job failures and inspecting the resulting data files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from kerbline.sources.tables import Table


@contextmanager
def crash_on_write(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or ``after``) writing the table; expect the block to raise."""
    original_write = Table.write

    def failing_write(table: Table, *args, **kwargs) -> int:
        if table.name != table_name:
            return original_write(table, *args, **kwargs)
        if after:
            original_write(table, *args, **kwargs)
        raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Table, "write", failing_write)
        yield


def list_data_files(table: Table, subdir: str = "") -> set[Path]:
    """List the table's data files. Every write generates new file names."""
    return set(Path(table.location.path, subdir).rglob("*.parquet"))


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"no Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
