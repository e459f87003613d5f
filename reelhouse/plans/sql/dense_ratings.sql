{dense_ratings}
