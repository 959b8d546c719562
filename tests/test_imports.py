"""Every module of the library imports on its own, without the helper
folders that sit next to it."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import fundbook


def test_every_module_imports_alone():
    names = [m.name for m in pkgutil.walk_packages(fundbook.__path__, "fundbook.")]
    assert "fundbook.operators.carts" in names and "fundbook.streaming.jobs" in names
    # In a process of its own: this one may have imported anything before.
    code = f"""
import importlib, sys
for name in {names!r}:
    importlib.import_module(name)
print([m for m in sys.modules if m.split(".")[0] in ("_checks", "__spark_entry__")])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(fundbook.__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "[]"
