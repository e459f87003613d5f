{candidates}
