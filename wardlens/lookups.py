"""Code lists shared by every job. Matching against them is exact and case-sensitive."""

# The ten federal health regions, each with its state and territory codes.
REGION_STATES = {
    "Region 1": ("CT", "MA", "ME", "NH", "RI", "VT"),
    "Region 2": ("NJ", "NY", "PR", "VI"),
    "Region 3": ("DC", "DE", "MD", "PA", "VA", "WV"),
    "Region 4": ("AL", "FL", "GA", "KY", "MS", "NC", "SC", "TN"),
    "Region 5": ("IL", "IN", "MI", "MN", "OH", "WI"),
    "Region 6": ("AR", "LA", "NM", "OK", "TX"),
    "Region 7": ("IA", "KS", "MO", "NE"),
    "Region 8": ("CO", "MT", "ND", "SD", "UT", "WY"),
    "Region 9": ("AS", "AZ", "CA", "GU", "HI", "NV"),
    "Region 10": ("AK", "ID", "OR", "WA"),
}

# The five ownership categories, each with its source values in the hospital directory.
CATEGORY_OWNERS = {
    "Government": (
        "Government - Federal",
        "Government - Hospital District or Authority",
        "Government - Local",
        "Government - State",
    ),
    "Non-Profit": (
        "Voluntary non-profit - Church",
        "Voluntary non-profit - Other",
        "Voluntary non-profit - Private",
    ),
    "For-Profit": ("Proprietary",),
    "Tribal": ("Tribal",),
    "Physician-Owned": ("Physician",),
}

# The care measures shown on the dashboards, with their display names.
KEY_MEASURES = {
    "OP_18b": "ED Wait Time (median minutes)",
    "OP_22": "ED Left Without Being Seen (%)",
    "OP_23": "ED Head CT Results Within 45 Minutes (%)",
    "IMM_3": "Healthcare Workers Influenza Vaccination (%)",
    "SEP_1": "Sepsis Bundle Compliance (%)",
    "EDV": "Emergency Department Volume",
}

# The only care measure with a categorical score, and its bands in ascending order of volume.
VOLUME_MEASURE = "EDV"
VOLUME_BANDS = ("low", "medium", "high", "very high")

# Star-rating bin edges and the quality tier label for each bin.
TIER_EDGES = (0, 2, 3, 4, 5)
TIER_LABELS = ("Below Average", "Average", "Above Average", "Excellent")

# The publisher's placeholder for a suppressed value.
SUPPRESSED = "Not Available"

STATE_REGION = {
    state: region for region, states in REGION_STATES.items() for state in states
}
OWNER_CATEGORY = {
    owner: category for category, owners in CATEGORY_OWNERS.items() for owner in owners
}
