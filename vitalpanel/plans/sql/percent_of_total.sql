SELECT dimension, category, percent FROM {outlier_shares}
