"""The segmentation model interface used by training and inference, and its built-in implementations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import Protocol

import numpy as np

BackwardFn = Callable[[np.ndarray], np.ndarray]
Predictor = Callable[[np.ndarray], np.ndarray]

# Logits of identically trained heads differ only by floating-point error, so treat them as tied.
LOGIT_TOLERANCE = 1e-12


class Model(Protocol):
    """A stateless network over NumPy arrays. Weights are passed in as a single flat vector.

    Large models may also implement `predictor(weights, channels, heads)`, which preprocesses the weights once and
    returns a function mapping images to the same logits as `forward`. Inference then uses it with larger batches.
    """

    architecture: str
    """The name that identifies the model in plans and checkpoints."""

    pointwise: bool
    """True if a voxel's scores depend only on that voxel, so windows do not need to overlap."""

    def param_count(self, channels, heads):
        """Return the length of the weight vector. Use plain arithmetic: this is also called with Spark columns.

        The backbone weights (those of a model with zero heads) come first. A warm start transfers only these
        from a dataset with different labels.
        """

    def initial_weights(
        self, channels: int, heads: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the initial weight vector of an untrained model."""

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return logits of shape (heads, N * Z * Y * X) for images of shape (channels, N, Z, Y, X), and a backward
        function that maps the gradient w.r.t. the logits to the gradient w.r.t. the weights.
        """


@dataclass(frozen=True)
class Softmax:
    """A linear classifier on a voxel's channels. Each head has one weight per channel, followed by its bias."""

    architecture = "softmax"
    pointwise = True

    def param_count(self, channels, heads):
        return heads * (channels + 1)

    def initial_weights(
        self, channels: int, heads: int, rng: np.random.Generator
    ) -> np.ndarray:
        return np.zeros(self.param_count(channels, heads))

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, BackwardFn]:
        features = images.reshape(len(images), -1)
        weight_matrix = weights.reshape(heads, -1)

        def backward(grad_logits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [grad_logits @ features.T, grad_logits.sum(axis=1, keepdims=True)],
                axis=1,
            ).ravel()

        return np.dot(weight_matrix[:, :-1], features) + weight_matrix[:, -1:], backward


@dataclass(frozen=True)
class NeighbourSoftmax:
    """`Softmax` on a voxel's channels and their mean over its 6-connected neighbours, to separate noise from tissue.

    It also serves as an example of a custom model that wraps another.
    """

    architecture = "neighbour_softmax"
    pointwise = False

    def param_count(self, channels, heads):
        return Softmax().param_count(2 * channels, heads)

    def initial_weights(
        self, channels: int, heads: int, rng: np.random.Generator
    ) -> np.ndarray:
        return Softmax().initial_weights(2 * channels, heads, rng)

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, BackwardFn]:
        neighbour_sum = np.zeros(images.shape)
        neighbour_count = np.zeros(images.shape[2:])
        for trailing_axes in range(3):
            lower, upper = (
                (..., axis_slice, *[slice(None)] * trailing_axes)
                for axis_slice in (slice(None, -1), slice(1, None))
            )
            for dst, src in ((lower, upper), (upper, lower)):
                neighbour_sum[dst] += images[src]
                neighbour_count[dst] += 1
        return Softmax().forward(
            weights,
            np.concatenate([images, neighbour_sum / np.maximum(neighbour_count, 1)]),
            heads,
        )


@dataclass(frozen=True)
class ConvNet:
    """Two 3 x 3 x 3 convolution layers with leaky ReLU, followed by a linear classifier.

    The weight vector holds each layer's kernel (output, input, tap) followed by its biases. `width` is the number of
    filters in a newly initialized network; for existing weights, the width is inferred from the vector's length.
    """

    width: int = 8
    leak: float = 0.01

    architecture = "conv"
    pointwise = False

    def param_count(self, channels, heads):
        return (
            self.width * (27 * channels + 1)
            + self.width * (27 * self.width + 1)
            + heads * (self.width + 1)
        )

    def initial_weights(
        self, channels: int, heads: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Initialize random kernels with a scaled-up centre tap, so a voxel's own value propagates from the start."""
        params = []
        for in_channels in (channels, self.width):
            kernel = rng.normal(
                0, 0.05 / np.sqrt(in_channels), (self.width, in_channels, 27)
            )
            kernel[..., 13] *= 20
            params += [kernel.ravel(), np.zeros(self.width)]
        return np.concatenate([*params, np.zeros(heads * (self.width + 1))])

    def layers(
        self, weights: np.ndarray, channels: int, heads: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (kernel, bias) views into `weights` for both convolutions, followed by the classifier."""
        # The parameter count is quadratic in the width, so solve for the width.
        linear_coeff = 27 * channels + 2 + heads
        width = (
            math.isqrt(linear_coeff**2 + 108 * (len(weights) - heads)) - linear_coeff
        ) // 54
        layers = []
        for in_channels in (channels, width):
            kernel, bias, weights = np.split(
                weights, np.cumsum([27 * width * in_channels, width])
            )
            layers.append((kernel.reshape(width, in_channels, 27), bias))
        return [*layers, (weights[:-heads].reshape(heads, width), weights[-heads:])]

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, BackwardFn]:
        *conv_params, (classifier, head_bias) = self.layers(weights, len(images), heads)
        width, layer_cache = classifier.shape[1], []
        # Either the kernel or the images must be copied into another layout; choose the smaller copy.
        conv_cls = _Im2ColConv if images[0].size < width else _PerTapConv
        for kernel, bias in conv_params:
            conv = conv_cls(kernel, images)
            preact = conv.sums() + bias.reshape(-1, 1, 1, 1, 1)
            slope = np.where(preact > 0, 1, self.leak)
            layer_cache.append((conv, slope))
            images = preact * slope
        features = images.reshape(width, -1)

        def backward(grad_logits: np.ndarray) -> np.ndarray:
            grads = [(grad_logits @ features.T).ravel(), grad_logits.sum(axis=1)]
            grad_output = (classifier.T @ grad_logits).reshape(images.shape)
            for layer_idx, (conv, slope) in reversed(list(enumerate(layer_cache))):
                grad_preact = grad_output * slope
                flat_grad = grad_preact.reshape(width, -1)
                grads = [conv.by_kernel(flat_grad), flat_grad.sum(axis=1), *grads]
                if layer_idx:
                    grad_output = conv.by_input(grad_preact)
            return np.concatenate(grads)

        return classifier @ features + head_bias[:, None], backward


@dataclass(frozen=True)
class TwoScaleNet:
    """The sum of two pathways (Kamnitsas et al., 2017): a wide `ConvNet` on the means of a window's eight octants, for
    context, and `NeighbourSoftmax` on its voxels, for detail.

    As in most large segmentation networks, nearly all weights operate at low resolution. Adam updates every weight by
    a similar amount, so the detail pathway is scaled by `width` to learn at a rate comparable to the context pathway.
    """

    width: int = 1056

    architecture = "two_scale_conv"
    pointwise = False

    def param_count(self, channels, heads):
        return ConvNet(self.width).param_count(
            channels, heads
        ) + NeighbourSoftmax().param_count(channels, heads)

    def initial_weights(
        self, channels: int, heads: int, rng: np.random.Generator
    ) -> np.ndarray:
        pathways = ConvNet(self.width), NeighbourSoftmax()
        return np.concatenate(
            [pathway.initial_weights(channels, heads, rng) for pathway in pathways]
        )

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, BackwardFn]:
        channels, batch_size = images.shape[:2]
        pooled, membership = _pool_octants(images)
        context_weights, detail_weights = np.split(
            weights, [ConvNet(self.width).param_count(channels, heads)]
        )
        context, context_backward = ConvNet(self.width).forward(
            context_weights, pooled, heads
        )
        detail, detail_backward = NeighbourSoftmax().forward(
            detail_weights, images, heads
        )

        def backward(grad_logits: np.ndarray) -> np.ndarray:
            grad_context = (
                grad_logits.reshape(heads, batch_size, -1) @ membership
            ).reshape(heads, -1)
            return np.concatenate(
                [
                    context_backward(grad_context),
                    detail_backward(grad_logits) * self.width,
                ]
            )

        return (context.reshape(heads, batch_size, -1) @ membership.T).reshape(
            heads, -1
        ) + detail * self.width, backward

    def predictor(self, weights: np.ndarray, channels: int, heads: int) -> Predictor:
        """Return a function that computes the logits of `forward` with an eighth of the multiplications.

        See `_convolve_pairs`. The function holds no reference to `weights`.
        """
        network = ConvNet(self.width)
        context_weights, detail_weights = np.split(
            weights, [network.param_count(channels, heads)]
        )
        *conv_params, head_params = network.layers(context_weights, channels, heads)
        layers = [(_pair_kernel(kernel), bias.copy()) for kernel, bias in conv_params]
        classifier, head_bias, detail_weights = map(
            np.copy, (*head_params, detail_weights)
        )

        def predict(images: np.ndarray) -> np.ndarray:
            pooled, membership = _pool_octants(images)
            features = np.ascontiguousarray(pooled.transpose(2, 3, 4, 1, 0))
            for kernel, bias in layers:
                features = _convolve_pairs(
                    kernel, features, np.empty((*features.shape[:-1], self.width))
                )
                octant_features = features.reshape(-1, *features.shape[-2:])
                for preact in octant_features:
                    preact += bias
                    np.maximum(preact, network.leak * preact, out=preact)
            context = (octant_features @ classifier.T + head_bias).T
            detail, _ = NeighbourSoftmax().forward(detail_weights, images, heads)
            return (context.reshape(-1, len(octant_features)) @ membership.T).reshape(
                heads, -1
            ) + detail * self.width

        return predict


def _pool_octants(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Average-pool each window by octant. Return the pooled images and a one-hot (voxel, octant) membership matrix."""
    channels, batch_size, *spatial_shape = images.shape
    grid = np.minimum(spatial_shape, 2)
    octant_coords = np.ix_(
        *(
            np.arange(length) * n_bins // length
            for length, n_bins in zip(spatial_shape, grid)
        )
    )
    membership = np.eye(grid.prod())[np.ravel_multi_index(octant_coords, grid).ravel()]
    means = images.reshape(channels, batch_size, -1) @ (
        membership / membership.sum(axis=0)
    )
    return means.reshape(channels, batch_size, *grid), membership


def _pair_kernel(kernel: np.ndarray) -> np.ndarray:
    """Return the kernel as (z, y, x, output, input), with the centre tap subtracted from the outer two on each axis."""
    transform = np.array([[1.0, -1, 0], [0, 1, 0], [0, -1, 1]])
    taps = np.kron(transform, np.kron(transform, transform)) @ kernel.reshape(-1, 27).T
    return taps.reshape(3, 3, 3, *kernel.shape[:2])


def _convolve_pairs(
    kernel: np.ndarray, images: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Convolve images (z, y, x, N, input) that are at most two voxels long on each axis with a `_pair_kernel`.

    Taps a, b, c map voxels u, v to bu + cv and au + bv. These equal b(u + v) plus (c - b)v or (a - b)u, which takes
    three products, as in Karatsuba multiplication. Over three axes this is 27 products instead of the naive 216.
    """
    if kernel.ndim == 2:
        np.matmul(images, kernel.T, out=out)
    elif len(images) == 1:
        _convolve_pairs(kernel[1], images[0], out[0])
    else:
        _convolve_pairs(kernel[2], images[1], out[0])
        _convolve_pairs(kernel[0], images[0], out[1])
        out += _convolve_pairs(kernel[1], images[0] + images[1], np.empty_like(out[0]))
    return out


class _PerTapConv:
    """Convolution and its gradients for large inputs: one matmul per tap, using a transposed copy of the kernel."""

    def __init__(self, kernel: np.ndarray, images: np.ndarray):
        self._kernel = np.ascontiguousarray(kernel.transpose(2, 0, 1))
        self._images = images

    def sums(self) -> np.ndarray:
        return _convolve(self._kernel, self._images)

    def by_kernel(self, flat_grad_output: np.ndarray) -> np.ndarray:
        grad_kernel = np.zeros_like(self._kernel)
        for tap, shifted in _iter_shifted_images(self._images):
            grad_kernel[tap] = flat_grad_output @ shifted.T
        return grad_kernel.transpose(1, 2, 0).ravel()

    def by_input(self, grad_output: np.ndarray) -> np.ndarray:
        return _convolve(self._kernel[::-1].transpose(0, 2, 1), grad_output)


class _Im2ColConv:
    """Convolution and its gradients for small inputs: one matmul with the im2col matrix, without copying the kernel."""

    def __init__(self, kernel: np.ndarray, images: np.ndarray):
        self._kernel = kernel.reshape(len(kernel), -1)
        self._shape = images.shape[1:]
        unfolded = np.zeros((len(images), 27, images[0].size))
        for tap, shifted in _iter_shifted_images(images):
            unfolded[:, tap] = shifted
        self._neighbours = unfolded.reshape(27 * len(images), -1)

    def sums(self) -> np.ndarray:
        return (self._kernel @ self._neighbours).reshape(-1, *self._shape)

    def by_kernel(self, flat_grad_output: np.ndarray) -> np.ndarray:
        return (flat_grad_output @ self._neighbours.T).ravel()

    def by_input(self, grad_output: np.ndarray) -> np.ndarray:
        batch_size, depth, height, width = self._shape
        grad_unfolded = (
            self._kernel.T @ grad_output.reshape(len(grad_output), -1)
        ).reshape(-1, 27, *self._shape)
        padded = np.zeros(
            (len(grad_unfolded), batch_size, depth + 2, height + 2, width + 2)
        )
        for tap, (z, y, x) in enumerate(product(range(3), repeat=3)):
            padded[:, :, z : z + depth, y : y + height, x : x + width] += grad_unfolded[
                :, tap
            ]
        return padded[:, :, 1:-1, 1:-1, 1:-1]


def _iter_shifted_images(images: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each kernel tap's index and the zero-padded images shifted by its offset."""
    depth, height, width = images.shape[2:]
    padded = np.pad(images, [(0, 0), (0, 0), (1, 1), (1, 1), (1, 1)])
    for tap, (z, y, x) in enumerate(product(range(3), repeat=3)):
        if z == 1 or depth > 1:
            yield tap, padded[
                :, :, z : z + depth, y : y + height, x : x + width
            ].reshape(len(images), -1)


def _convolve(kernel: np.ndarray, images: np.ndarray) -> np.ndarray:
    output = np.zeros((kernel.shape[1], images[0].size))
    for tap, shifted in _iter_shifted_images(images):
        output += np.dot(kernel[tap], shifted)
    return output.reshape(-1, *images.shape[1:])


ARCHITECTURES: dict[str, Model] = {
    model.architecture: model
    for model in (Softmax(), NeighbourSoftmax(), ConvNet(), TwoScaleNet())
}
