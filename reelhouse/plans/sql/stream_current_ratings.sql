{current_ratings}
