"""Jobs under test by name, each a callable of (spark, root)."""

from rentgauge.plans import scores

JOBS = {
    "scope_properties": scores.scope_properties,
    "amenity_term_frequency": scores.amenity_term_frequency,
    "amenity_weights": scores.amenity_weights,
    "property_amenity_weights": scores.property_amenity_weights,
    "amenity_score": scores.amenity_score,
    "cost_range_parse": scores.cost_range_parse,
    "property_cost_totals": scores.property_cost_totals,
    "expense_score": scores.expense_score,
    "fee_share": scores.fee_share,
    "review_sentence_sentiment": scores.review_sentence_sentiment,
    "review_score": scores.review_score,
    "school_means": scores.school_means,
    "school_score": scores.school_score,
}
