"""Reference SQL of the jobs, kept as ``.sql`` files beside each job's module.

Each file states in plain SQL what its job returns, over the snapshot tables registered
as views under their own names.  The test suite runs it in an embedded engine and
compares the rows with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("hydromart.operators", "hydromart.plans", "hydromart.streaming")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                names.append(f.name[:-4])
    return sorted(names)
