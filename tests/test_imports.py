"""The library stands alone: every module imports without the run harness."""

import os
import subprocess
import sys

CHECK = """
import importlib, pkgutil, sys
import farebox
names = [m.name for m in pkgutil.walk_packages(farebox.__path__, "farebox.")]
for name in names:
    importlib.import_module(name)
assert len(names) > 20, names
loaded = [m for m in sys.modules if m == "__spark_entry__" or m.startswith("_checks")]
assert not loaded, loaded
"""


def test_every_module_imports_without_harness_modules():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run([sys.executable, "-c", CHECK], cwd=root, capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr
