import numpy as np


def min_reachable_ids(ids, adjacency):
    """Map each ID to the smallest ID in its connected component. ``adjacency`` must be symmetric."""
    labels = np.array(ids)
    while True:
        next_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (next_labels == labels).all():
            return dict(zip(ids, labels.tolist(), strict=True))
        labels = next_labels
