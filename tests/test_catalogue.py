import re
from pathlib import Path

from tallyhouse.cli import STREAMING_TABLES, discover_entry_points


def test_docs_catalogue_matches_cli_entry_points():
    catalogue = (Path(__file__).parents[1] / "docs" / "catalogue.md").read_text(
        encoding="utf-8"
    )
    names_by_kind = {
        "job": discover_entry_points("jobs"),
        "report": discover_entry_points("queries"),
        "stream": STREAMING_TABLES,
    }
    entry_points = {
        (name, kind) for kind, names in names_by_kind.items() for name in names
    }
    assert (
        set(re.findall(r"^\| `(\w+)` \| (\w+) \|", catalogue, re.MULTILINE))
        == entry_points
    )
