"""Files of the language model stay whole when a task writes them again."""

from __future__ import annotations

import os

import numpy as np

from venuelake.llm.elias_fano import EliasFano


def test_mapped_files_survive_a_second_write(tmp_path):
    values = np.arange(0, 9000, 3)
    EliasFano.save(str(tmp_path), "n", values)
    mapped = EliasFano.load(str(tmp_path), "n")
    names = set(os.listdir(tmp_path))
    EliasFano.save(str(tmp_path), "n", values[:5])
    assert set(os.listdir(tmp_path)) == names
    assert (mapped[np.arange(len(values))] == values).all()
    assert EliasFano.load(str(tmp_path), "n").size == 5
