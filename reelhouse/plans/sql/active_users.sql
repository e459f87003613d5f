{active_users}
