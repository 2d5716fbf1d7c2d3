"""Business definitions: customer populations, source system codes and lookback windows."""

from dataclasses import dataclass
from datetime import date

# Used when no run date is given. Jobs never read the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2024, 8, 12)

ORDER_WINDOW_MONTHS = 24
RECENT_ORDER_MONTHS = 12
VISIT_WINDOW_MONTHS = 24
READING_WINDOW_MONTHS = 5
SESSION_GAP_SECONDS = 1800

# Reader log: the action codes and file formats that count as reading.
CLICK_ACTIONS = ("RMS_EB_RA", "RMS_MO_DVS")
COMPLETION_ACTIONS = ("RMS_EB_RE", "RMS_MO_RE")
COUNTED_FORMATS = ("PDFC", "PDF", "CT", "MP3", "MP3T", "APPB", "ZIP", "MP4A", "MP4C")

# Book catalogue: the content type or subject that each reading feature counts.
CONTENT_TYPES = {"video_count": "VIDEO", "ebook_count": "EBOOK", "pbook_count": "PBOOK"}
SUBJECTS = {
    "lang": "언어",
    "social_history": "사회역사",
    "encyclopedia": "백과종합",
    "math_science": "수리과학",
    "culture_art": "문화예술",
}

# Parent app: the tracked screen names, and the query parameter that holds the product code.
HOME_MENU = "라운지 홈"
SEARCH_MENU = "북클럽몰>검색결과 상품 목록"
COACHING_MENU = "AI독서코칭"
PRODUCT_PARAMETER = "prdMstCd"

# Family contracts: the codes that identify active memberships and qualifying child contracts.
MEMBER_CHANNEL = "M"
LIVE_MEMBER_STATUSES = ("1", "3")
QUALIFYING_CONTRACT_STATUSES = ("1", "3", "4", "6")
QUALIFYING_BUSINESS_UNIT = "2000"

PURCHASE_FEATURES = (
    "recent_purchase_in_months",
    "total_purchase_count",
    "total_purchase_amount",
    "purchase_freque_last_6_months",
    "purchase_cost_last_6_months",
    "total_series_count",
)
VISIT_COUNTS = (
    "lounge_home_visit_count",
    "search_count_total",
    "mtrl_search_count",
    "ai_reading_coaching_total",
)
APP_FEATURES = ("months_since_last_visit", *VISIT_COUNTS)
PARENT_SCORING_FEATURES = (*PURCHASE_FEATURES, "remain_point", "age")
CHILD_FEATURES = (
    "age",
    "ct_click",
    "ct_completed",
    "video_count",
    "ebook_count",
    *SUBJECTS,
)


@dataclass(frozen=True)
class Population:
    """A customer type that is segmented independently.

    ``features`` lists all feature columns in its labelled dataset;
    ``scoring_features`` is the subset used to assign segments.
    """

    name: str
    id_column: str
    labelled_table: str
    features: tuple[str, ...]
    scoring_features: tuple[str, ...]


PARENTS = Population(
    "parent",
    "prnts_cstmr_id",
    "parent_training",
    (*PARENT_SCORING_FEATURES, *APP_FEATURES),
    PARENT_SCORING_FEATURES,
)
CHILDREN = Population(
    "child", "chldn_cstmr_id", "child_training", CHILD_FEATURES, CHILD_FEATURES
)
POPULATIONS = (PARENTS, CHILDREN)
