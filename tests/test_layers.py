"""Tests that the general-purpose layers do not depend on the jobs built on top of them."""

import re
from pathlib import Path

import pytest

import wardlens

LAYER_ORDER = ["runtime", "functions", "operators", "sources", "plans", "streaming"]


def test_llm_package_is_not_imported_by_other_modules():
    root = Path(wardlens.__file__).parent
    non_llm_paths = [
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    ]
    assert not [
        path
        for path in non_llm_paths
        if "wardlens.llm" in path.read_text(encoding="utf-8")
    ]


@pytest.mark.parametrize("layer", LAYER_ORDER[:-1])
def test_layer_does_not_import_higher_layers(layer):
    module_paths = (Path(wardlens.__file__).parent / layer).rglob("*.py")
    source_code = "\n".join(path.read_text(encoding="utf-8") for path in module_paths)
    imported = set(
        re.findall(r"^from wardlens\.(\w+)", source_code, flags=re.MULTILINE)
    )
    assert not imported & set(LAYER_ORDER[LAYER_ORDER.index(layer) + 1 :])
