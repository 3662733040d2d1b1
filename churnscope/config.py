"""The churn rule and the fixed vocabularies it relies on."""

from __future__ import annotations

from dataclasses import dataclass, field

# The page that confirms a cancellation and the tiers on which it counts as churn.
CANCEL_CONFIRM_PAGE = "Cancellation Confirmation"
CHURN_LEVELS = ("free", "paid")

# Pages whose per-user counts would reveal the label; kept out of the features.
LABEL_PAGES = ("Cancel", "Cancellation Confirmation")

# The 19 pages a logged-in account can visit, in alphabetical order.
ACCOUNT_PAGES = (
    "About",
    "Add Friend",
    "Add to Playlist",
    "Cancel",
    "Cancellation Confirmation",
    "Downgrade",
    "Error",
    "Help",
    "Home",
    "Logout",
    "NextSong",
    "Roll Advert",
    "Save Settings",
    "Settings",
    "Submit Downgrade",
    "Submit Upgrade",
    "Thumbs Down",
    "Thumbs Up",
    "Upgrade",
)

# The feature vocabulary: account pages that do not reveal the label.
FEATURE_PAGES = tuple(p for p in ACCOUNT_PAGES if p not in LABEL_PAGES)

# Fixed code tables; any other value, or NULL, maps to the fallback code.
GENDER_CODES = {"F": 0, "M": 1}
LEVEL_CODES = {"free": 0, "paid": 1}
UNKNOWN_CODE = 2

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"


@dataclass(frozen=True)
class ChurnRule:
    """Which events mark a user as churned.

    A user churned when one of their cleaned events has ``page == cancel_page``
    and ``level`` in ``levels``. Both comparisons are exact and case-sensitive.
    """

    cancel_page: str = CANCEL_CONFIRM_PAGE
    levels: tuple[str, ...] = CHURN_LEVELS
    label_pages: tuple[str, ...] = LABEL_PAGES
    feature_pages: tuple[str, ...] = field(default=FEATURE_PAGES)


DEFAULT_RULE = ChurnRule()

# The rule that marks a submitted downgrade, a second churn-like signal.
DOWNGRADE_RULE = ChurnRule(cancel_page=DOWNGRADE_PAGE)
