"""DataFrame-in, DataFrame-out building blocks.

* ``text``         splitting, tokenizing, dictionary segmentation, stop words
* ``features``     hashed term counts, IDF, sparse arrays, dense assembly
* ``naive_bayes``  multinomial naive Bayes fit and scoring
* ``linear``       least-squares and logistic regression by full-batch descent
* ``ml_models``    elastic net and multinomial logistic regression (Spark ML)
* ``metrics``      regression and classification metrics
* ``prepare``      labels, reproducible splits, exact class balancing, previews
"""
