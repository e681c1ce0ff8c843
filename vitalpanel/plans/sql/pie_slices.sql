SELECT dimension, category AS label, percent, sort_position AS slice_no
FROM {outlier_shares}
WHERE category IS NOT NULL
