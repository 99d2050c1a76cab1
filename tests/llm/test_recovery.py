from __future__ import annotations

import subprocess
import sys
from pathlib import Path


def test_materializing_operators_return_same_results_after_task_failures(
    data_root, tmp_path
):
    """Run in a subprocess because the shared SparkSession does not retry failed tasks."""
    command = [
        sys.executable,
        str(Path(__file__).with_name("lost_tasks.py")),
        str(data_root / "sf0.001"),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
