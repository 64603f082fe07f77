"""Business constants of the franchise, gathered in one place. Every job takes them as defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Business:
    # Payment line type paid through the payment gateway.
    gateway_payment_type: int = 767
    # Payment line type paid inside a bundle of cases.
    bundle_payment_type: int = 20
    # Transaction status of a settled payment (exact text).
    paid_status: str = "Pago"
    # Case statuses that do not count as a sale under the old model (exact text after trimming).
    cancelled_statuses: tuple = ("Cancelado", "Cancelado Cliente")
    # Case statuses of cases still being worked.
    open_statuses: tuple = ("Em Andamento", "Pendente")
    # The franchisor's own branch.
    franchisor_branch: int = 1
    # Business model whose sales are recognised at registration.
    registration_model: int = 5
    # The auction robot user that stands in for a missing winner, and the branch it maps to.
    auction_house_user: int = 214
    auction_house_branch: int = 1
    # Selling branches that keep the credit when the franchisor bought the lead.
    crediting_branches: tuple = (54, 85)
    # Bid status of a winning bid.
    winning_bid_status: int = 3
    # Days after a listing during which a sale is credited to the auctioned lead.
    attribution_days: int = 75
    # Action rule ids that open a funnel passage.
    entry_actions: tuple = (3, 9, 15)
    # Action rule ids that close a passage, with the outcome label each gives.
    exit_labels: tuple = ((4, "Perdido"), (8, "Conquistado"), (22, "Contestado"))
    # Action rule ids of a lead won at auction and of a lead looking at its offer page.
    award_action: int = 3
    page_visit_action: int = 10
    # The user under whose name the lead exchange writes to the activity log.
    log_robot_user: int = 1
    # Lead status code of a deleted lead in a change batch.
    deleted_lead_status: int = 5


BUSINESS = Business()
