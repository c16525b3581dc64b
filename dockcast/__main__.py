from dockcast.cli import main

main()
