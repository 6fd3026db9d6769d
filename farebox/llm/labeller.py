"""A recurrent labeller that tells the main text of a page from everything around it.

Each block of a page becomes a vector: the sum of learned vectors for the tags
and names on its path, and the mean of learned vectors for its hashed words. A
bidirectional LSTM reads the page's blocks in both directions, so that each
block is judged in the light of the whole page.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from farebox.llm.html_blocks import FEATURES, blocks
from farebox.llm.words import word_ids

WORDS = 4096
SIZE = 24
STATE = 16
# Blocks that are labelled together, padding included, unless one page has more.
TOGETHER = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


class Labeller:
    """Weights of the model, its predictions and its training."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.weights = {
            "path": random.normal(0, 0.1, (FEATURES, SIZE)),
            "word": random.normal(0, 0.1, (WORDS, SIZE)),
            "shape": random.normal(0, 0.1, (3, SIZE)),
            "out": random.normal(0, 0.2, 2 * STATE + SIZE + 1),
        }
        for way in ("forth", "back"):
            self.weights[way] = random.normal(0, 0.2, (SIZE + STATE + 1, 4 * STATE))
            self.weights[way][-1, STATE : 2 * STATE] = 1  # remember at first

    def _inputs(self, pages: list[list]) -> dict:
        every = [b for page in pages for b in page]
        texts = pa.array([b[0] for b in every], pa.string())
        words, bounds = [], [np.zeros(1, np.int64)]
        for _, ids, cuts, _ in word_ids(texts):
            words.append((ids % np.uint64(WORDS)).astype(np.int64))
            bounds.append(bounds[-1][-1] + cuts[1:])
        path = np.fromiter((f for b in every for f in b[1]), np.int64)
        path_starts = np.cumsum([0] + [len(b[1]) for b in every])[:-1]
        length = np.array([len(b[0]) for b in every])
        shape = np.stack([np.log1p(length) / 5, [b[2] for b in every], np.ones(len(every))], 1)
        longest, many = max(map(len, pages)), len(pages)
        page = np.repeat(np.arange(many), [len(p) for p in pages])
        at = np.concatenate([np.arange(len(p)) for p in pages])
        return {"path": path, "path_starts": path_starts, "words": np.concatenate(words), "bounds": np.concatenate(bounds), "shape": shape, "page": page, "at": at, "size": (longest, many)}

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        w, steps = self.weights[way], []
        h = c = np.zeros((x.shape[1], STATE))
        out = np.empty((*x.shape[:2], STATE))
        for t in range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1):
            seen = np.hstack([x[t], h, np.ones((len(h), 1))])
            gates = seen @ w
            i, f, o = (_sigmoid(gates[:, k * STATE : (k + 1) * STATE]) for k in range(3))
            g = np.tanh(gates[:, 3 * STATE :])
            mask = there[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if learning:
                steps.append((t, seen, i, f, o, g, c, squashed, mask))
            c, h = np.where(mask, new, c), np.where(mask, o * squashed, h)
            out[t] = h
        return out, steps

    def _back(self, way: str, steps: list, out: np.ndarray, grad: dict, x_grad: np.ndarray) -> None:
        w = self.weights[way]
        dh = dc = np.zeros((out.shape[1], STATE))
        total = np.zeros_like(w)
        for t, seen, i, f, o, g, before, squashed, mask in reversed(steps):
            dh = dh + out[t]
            inner = dh * o * (1 - squashed**2) + dc
            gates = np.hstack([inner * g * i * (1 - i), inner * before * f * (1 - f), dh * squashed * o * (1 - o), inner * i * (1 - g**2)]) * mask
            total += seen.T @ gates
            below = gates @ w.T
            x_grad[t] += below[:, :SIZE]
            dh = below[:, SIZE:-1] + dh * ~mask
            dc = np.where(mask, inner * f, dc)
        grad[way] = total

    def _forward(self, given: dict, learning: bool = False) -> dict:
        w = self.weights
        count = np.maximum(np.diff(given["bounds"]), 1)[:, None]
        filled = np.diff(given["bounds"]) > 0
        words = np.zeros((len(count), SIZE))
        if filled.any():
            words[filled] = np.add.reduceat(w["word"][given["words"]], given["bounds"][:-1][filled])
        flat = np.add.reduceat(w["path"][given["path"]], given["path_starts"]) + words / count + given["shape"] @ w["shape"]
        x, there = np.zeros((*given["size"], SIZE)), np.zeros(given["size"], bool)
        x[given["at"], given["page"]], there[given["at"], given["page"]] = flat, True
        forth, forth_steps = self._run("forth", x, there, learning)
        back, back_steps = self._run("back", x, there, learning)
        both = np.concatenate([forth, back, x, np.ones((*given["size"], 1))], axis=2)[given["at"], given["page"]]
        return {"both": both, "score": both @ w["out"], "steps": {"forth": forth_steps, "back": back_steps}, "count": count}

    def label(self, pages: list[list]) -> list[np.ndarray]:
        """For each page's blocks whether they are main text. Pages of like length run together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            many = max(1, min(len(order), TOGETHER // len(pages[order[-1]])))
            taken, order = order[-many:], order[:-many]
            main = self._forward(self._inputs([pages[i] for i in taken]))["score"] > 0
            for i, part in zip(taken, np.split(main, np.cumsum([len(pages[i]) for i in taken])[:-1]), strict=True):
                out[i] = part
        return out

    def learn(self, pages: list[list], labels: list[np.ndarray], epochs: int = 12, batch: int = 32, rate: float = 0.01) -> Labeller:
        """Fit the weights to labelled pages by gradient descent with running moments."""
        random = np.random.default_rng(0)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        turn = 0
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for start in range(0, len(order), batch):
                taken = order[start : start + batch]
                grad = self._gradient([pages[i] for i in taken], np.concatenate([labels[i] for i in taken]))
                turn += 1
                for k, g in grad.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
        return self

    def _gradient(self, pages: list[list], labels: np.ndarray) -> dict:
        given = self._inputs(pages)
        found = self._forward(given, learning=True)
        error = (_sigmoid(found["score"]) - labels) / len(labels)
        grad = {"out": found["both"].T @ error}
        both = np.zeros((*given["size"], 2 * STATE + SIZE))
        both[given["at"], given["page"]] = error[:, None] * self.weights["out"][:-1]
        x_grad = both[:, :, 2 * STATE :].copy()
        self._back("forth", found["steps"]["forth"], both[:, :, :STATE], grad, x_grad)
        self._back("back", found["steps"]["back"], both[:, :, STATE : 2 * STATE], grad, x_grad)
        flat = x_grad[given["at"], given["page"]]
        grad["shape"] = given["shape"].T @ flat
        for name, rows, values in (
            ("path", given["path"], np.repeat(flat, np.diff([*given["path_starts"], len(given["path"])]), axis=0)),
            ("word", given["words"], np.repeat(flat / found["count"], np.diff(given["bounds"]), axis=0)),
        ):
            grad[name] = np.zeros_like(self.weights[name])
            np.add.at(grad[name], rows, values)
        return grad
