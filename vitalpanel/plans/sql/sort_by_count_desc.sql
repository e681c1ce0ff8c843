SELECT dimension, category, outlier_count, sort_position FROM {outlier_shares}
