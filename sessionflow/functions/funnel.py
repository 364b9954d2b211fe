"""The purchase funnel: its steps, transitions and readable names."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FunnelSpec:
    """Ordered funnel steps (event names) and their short display names."""

    steps: tuple[str, ...] = (
        "view_item", "add_to_cart", "begin_checkout",
        "add_shipping_info", "add_payment_info", "purchase",
    )
    # Readable step names used in issue labels.
    labels: dict[str, str] = field(default_factory=lambda: {
        "view_item": "product view",
        "add_to_cart": "cart",
        "begin_checkout": "checkout",
        "add_shipping_info": "shipping",
        "add_payment_info": "payment",
        "purchase": "purchase",
    })
    # Column names of the seconds between adjacent pre-purchase steps.
    latency_names: tuple[str, ...] = (
        "t_view_to_cart_sec", "t_cart_to_checkout_sec", "t_checkout_to_shipping_sec",
        "t_shipping_to_payment_sec", "t_payment_to_purchase_sec",
    )

    @property
    def purchase(self) -> str:
        return self.steps[-1]

    @property
    def pre_purchase(self) -> tuple[str, ...]:
        return self.steps[:-1]

    @property
    def transitions(self) -> list[tuple[str, str]]:
        return list(zip(self.steps[:-1], self.steps[1:]))


FUNNEL = FunnelSpec()
