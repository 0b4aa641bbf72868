"""The recurrent network's gradients against finite differences of its loss."""

import numpy as np

from livebeat.llm.gated_network import GatedNetwork, Windows


def test_gradients_match_finite_differences():
    random = np.random.default_rng(3)
    network = GatedNetwork.fresh(random.integers(1, 50, 131), hidden=4)
    network.weights = {name: value + random.normal(size=value.shape).astype(np.float32) * 0.3
                       for name, value in network.weights.items()}
    texts = [random.integers(0, 131, length) for length in (20, 9, 1, 14, 5)]
    [(words, _, before)] = Windows.of(texts, lanes=3)
    start, there = np.zeros((len(words), 4), np.float32), words.T >= 0

    def loss() -> float:
        out = network.states(before, start)[0]
        return -network.log_shares(out[there], words.T[there])[0].sum(dtype=float)

    out, _, kept = network.states(before, start)
    slopes = {name: np.zeros_like(value) for name, value in network.weights.items()}
    back = np.zeros_like(out)
    back[there] = network.log_shares(out[there], words.T[there], slopes)[1]
    network._flow_back(before, back, kept, slopes)
    for name, value in network.weights.items():
        # Along the gradient itself the loss changes by the gradient's squared length.
        step = slopes[name] * (0.01 / np.linalg.norm(slopes[name]))
        value += step
        above = loss()
        value -= 2 * step
        below = loss()
        value += step
        assert np.isclose(above - below, 0.02 * np.linalg.norm(slopes[name]), rtol=0.01), name
