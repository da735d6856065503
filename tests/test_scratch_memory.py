import multiprocessing
import resource

import numpy as np

from foldwise.models import row_blocks


def faults_of_later_passes():
    page_fault_counts = []
    for _ in range(6):
        row_blocks._freeze_worker_gc([])
        assert len([np.ones(1 << 17) for _ in range(20)]) == 20
        page_fault_counts.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
    return page_fault_counts[-1] - page_fault_counts[0]


def test_worker_reuses_memory_after_first_pass():
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        assert pool.apply(faults_of_later_passes) < 1000
